"""Jobs that run training-data operators on the documents, labels, pages and embeddings tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    expr,
    lit,
    lower,
    lpad,
    size,
    split,
)

from tabsift.llm.ann import PartitionIndex
from tabsift.llm.bpe import Tokenizer
from tabsift.llm.divergence import compute_source_divergence
from tabsift.llm.embedding_dedup import find_near_duplicate_vectors
from tabsift.llm.language import (
    LanguageModel,
    extract_declared_language,
    extract_visible_text,
)
from tabsift.llm.licenses import scan_licenses
from tabsift.llm.line_dedup import LineDeduplicator
from tabsift.llm.packing import SequencePacker
from tabsift.llm.pii import replace_personal_data
from tabsift.llm.rows import sanitize_text
from tabsift.llm.simhash import find_near_duplicate_groups
from tabsift.llm.spelling import group_variants, extract_words
from tabsift.llm.toxicity import Lexicon
from tabsift.llm.warc import WarcArchive
from tabsift.sources.outputs import JobOutput
from tabsift.sources.tables import get_table_path

# Hold out 20% of the documents. Their labels are never used for training.
HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

# DuckDB reference query for the expected output of ``archive_pages``.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(repeats, 'revisit', 'response') AS record_type, if(repeats, last_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER (PARTITION BY payload) AS last_id,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id AS repeats
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_table_path(folder, name))


def learn_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Extend the toxicity lexicon using labelled documents outside the holdout set."""
    train_labels = read_corpus(spark, folder, "labels").filter(
        f"NOT {HOLDOUT_PREDICATE}"
    )
    return Lexicon().fit(read_corpus(spark, folder), train_labels)


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> Tokenizer:
    """Load a tokenizer from ``folder``, defaulting to the local directory in ``TOKENIZER_DIR``."""
    if not folder and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the folder of the vocabularies, or set TOKENIZER_DIR")
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Tokenizer.load(spark, f"{folder}/{name}")


def toxicity_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set.

    The fitted lexicon is saved for review and reuse.
    """
    lexicon = learn_lexicon(spark, data_dir)
    JobOutput.open(spark, "toxicity_scores", out_dir).model("lexicon", lexicon)
    scored_df = read_corpus(spark, data_dir).select(
        "doc_id", lexicon.assess("text").alias("it")
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "it.score",
        "int(it.score >= 0.5) AS predicted",
        "it.n_matches",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC archive, then look each one up and read it back.

    The size and digest of each response record are recomputed from the fetched payload.
    """
    pages = read_corpus(spark, data_dir, "pages")
    archive = WarcArchive.write(
        pages, JobOutput.open(spark, "archive_pages", out_dir).folder
    )
    return archive.fetch(pages).selectExpr(
        "page_id",
        "coalesce(octet_length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha1(payload), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licence notices, with their positions and any wording changes."""
    return scan_licenses(read_corpus(spark, data_dir))


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    docs = read_corpus(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_digests(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode every document, and return its token count and a digest of each result."""
    tokenizer = load_tokenizer(spark, vocabulary, tokenizer_dir)
    encoded_df = read_corpus(spark, data_dir).withColumn(
        "it", tokenizer.round_trip("text")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(it.ids)) AS n_tokens",
        "sha2(array_join(CAST(it.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(it.decoded, 256) AS decoded_sha256",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in all documents with consistent, realistic surrogate values.

    The secret key is read from the session config ``spark.tabsift.pii.secret``, if set.
    """
    return pseudonymize(read_corpus(spark, data_dir), count_as="n_replaced")


def pseudonymize(docs: DataFrame, count_as: str | None = None) -> DataFrame:
    """Replace PII with surrogates keyed by the session's secret, and recompute ``n_chars``."""
    secret = docs.sparkSession.conf.get("spark.tabsift.pii.secret", None)
    pseudonymized_df = replace_personal_data(docs, secret, count_as=count_as)
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 20,
    query_every: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the top-k inner-product neighbours of vectors whose ID is a multiple of query_every.

    The tuned probe count and its measured recall are saved as a report.
    """
    index = PartitionIndex.build(read_corpus(spark, data_dir, "embeddings"))
    queries = index.rows.filter(col("id") % query_every == 0)
    tuning_result = index.tune(queries, k, recall)
    output = JobOutput.open(spark, "nearest_embeddings", out_dir)
    output.report("probing", partitions=len(index.sizes), **tuning_result._asdict())
    return index.search(queries, k, tuning_result.probes).withColumnRenamed(
        "id", "vec_id"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    length: int = 1024,
    vocabulary: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    short_sequences: bool = False,
) -> DataFrame:
    """Pack all documents into training sequences and list each chunk with its checksum."""
    tokenizer = load_tokenizer(spark, vocabulary, tokenizer_dir)
    packer = SequencePacker(length, short_sequences=short_sequences)
    return add_checksums(packer.pack(read_corpus(spark, data_dir), tokenizer)).drop(
        "ids"
    )


def add_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token IDs to each packed document chunk."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.9, recall: float = 0.95
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and pick one to keep per group."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, min_cosine=min_cosine, recall=recall)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page.

    Each row has either a ``doc_id`` or a ``page_id``. The text model is trained on the labels of
    documents that are not ``held_out``, so the holdout set measures its accuracy. Predictions also
    use the markup and URL for pages, and the source for documents.
    """
    docs = read_corpus(spark, data_dir)
    null_id = lit(None).cast("long")
    texts = docs.select(
        "doc_id", null_id.alias("page_id"), "text", lit("").alias("declared"), "source"
    ).union(
        read_corpus(spark, data_dir, "pages").select(
            null_id,
            "page_id",
            extract_visible_text("html"),
            extract_declared_language("html"),
            "url",
        )
    )
    model = LanguageModel.fit(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    predictions = model.identify(
        texts, ["doc_id", "page_id"], declared="declared", address="source"
    )
    return predictions.withColumn("held_out", expr(HOLDOUT_PREDICATE))


def recurring_line_report(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Drop lines shared by many documents, and report line counts and a cleaned-text digest."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", sanitize_text("text").alias("text")
    )
    cleaned_df = LineDeduplicator(min_documents, keep_first=False).deduplicate(
        docs.withColumn("n_lines", size(split("text", "\n"))), count_as="n_dropped"
    )
    return cleaned_df.selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """List the documents' words, each with the much more frequent spelling it may be a variant of."""
    words = read_corpus(spark, data_dir).select(
        explode(extract_words("text")).alias("word")
    )
    return group_variants(words, min_length=min_length, min_count=min_count)


def source_divergence_audit(
    spark: SparkSession, data_dir: str, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Rank the most divergent sources and overrepresented terms for each language and source."""
    docs = read_corpus(spark, data_dir)
    return compute_source_divergence(
        docs, min_documents=min_documents, top_terms=top_terms
    )
