"""Source tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``.

For batch jobs, ``data_dir`` can also be the JDBC URL of a database with the same table names.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabsift.sources import filesystem
from tabsift.sources.database import DEFAULT_NUM_PARTITIONS, Database

PARCELS = "properties_2017"
SALES = "predictions_2017"
CUSTOMERS = "mall_customers"
SURVEY = "developer_survey"
FLOWERS = "flower_specimens"
LAND_USES = "propertylandusetype"

# Maps each lookup table to its description column. The key column is named "<table>id".
CODE_TABLES = {
    "airconditioningtype": "airconditioningdesc",
    "architecturalstyletype": "architecturalstyledesc",
    "buildingclasstype": "buildingclassdesc",
    "heatingorsystemtype": "heatingorsystemdesc",
    "propertylandusetype": "propertylandusedesc",
    "storytype": "storydesc",
    "typeconstructiontype": "typeconstructiondesc",
}

SCHEMAS = {
    PARCELS: """
        parcelid bigint, id bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint,
        basementsqft double, bathroomcnt double, bedroomcnt double, buildingclasstypeid bigint,
        buildingqualitytypeid bigint, calculatedbathnbr double, decktypeid bigint,
        finishedfloor1squarefeet double, calculatedfinishedsquarefeet double,
        finishedsquarefeet12 double, finishedsquarefeet13 double, finishedsquarefeet15 double,
        finishedsquarefeet50 double, finishedsquarefeet6 double, fips double, fireplacecnt double,
        fullbathcnt double, garagecarcnt double, garagetotalsqft double, hashottuborspa double,
        heatingorsystemtypeid bigint, latitude double, longitude double, lotsizesquarefeet double,
        poolcnt double, poolsizesum double, pooltypeid10 double, pooltypeid2 double,
        pooltypeid7 double, propertycountylandusecode string, propertylandusetypeid bigint,
        propertyzoningdesc string, rawcensustractandblock double, regionidcity bigint,
        regionidcounty bigint, regionidneighborhood bigint, regionidzip bigint, roomcnt double,
        storytypeid bigint, threequarterbathnbr double, typeconstructiontypeid bigint,
        unitcnt double, yardbuildingsqft17 double, yardbuildingsqft26 double, yearbuilt double,
        numberofstories double, fireplaceflag double, structuretaxvaluedollarcnt double,
        taxvaluedollarcnt double, assessmentyear double, landtaxvaluedollarcnt double,
        taxamount double, taxdelinquencyflag string, taxdelinquencyyear double,
        censustractandblock double
    """,
    SALES: """
        parcelid bigint, logerror double, transactiondate string
    """,
    CUSTOMERS: """
        customer_id bigint, gender string, age bigint, annual_income bigint,
        spending_score bigint, transportation string, accompanying_individuals bigint,
        hair_color string, wedding_band boolean
    """,
    SURVEY: """
        respondent bigint, age double, age1stcode string, gender string, yearscode string,
        yearscodepro string, employment string, devtype string, convertedcomp double,
        remarks string
    """,
    FLOWERS: """
        specimen_id bigint, sepal_length double, sepal_width double, petal_length double,
        petal_width double, species string
    """,
    **{
        name: f"{name}id bigint, {description} string"
        for name, description in CODE_TABLES.items()
    },
}

# Spark skips files that are more than maxFileAge older than the newest file (default: one week).
_MAX_FILE_AGE = "10000000d"


def is_database(data_dir: str) -> bool:
    """Return whether ``data_dir`` is a JDBC URL rather than a directory."""
    return str(data_dir).startswith("jdbc:")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the table's Parquet path."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    if is_database(data_dir):
        return read_from_database(spark, Database.from_settings(spark, data_dir), name)
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_from_database(spark: SparkSession, database: Database, name: str) -> DataFrame:
    """Read a JDBC table, partitioned on its first column, and cast it to its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    n_partitions = int(
        spark.conf.get("spark.tabsift.jdbcPieces", str(DEFAULT_NUM_PARTITIONS))
    )
    if name in CODE_TABLES:
        # Disable predicate pushdown, as the database may compare descriptions case-insensitively.
        properties = {**database.properties, "pushDownPredicate": "false"}
        database = replace(database, properties=properties)
        n_partitions = 1
    df = database.read_table(spark, name, schema.names[0], n_partitions)
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table's existing and newly arriving files, using its declared schema."""
    if not filesystem.exists(spark, get_table_path(data_dir, name)):
        raise FileNotFoundError(get_table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The file stream source requires a directory or glob. This glob also matches a single file.
    return reader.parquet(get_table_path(data_dir, "{" + name + "}"))
