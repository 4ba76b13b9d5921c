"""Preprocess raw documents into packed training sequences.

The pipeline filters out toxic documents and those in unknown languages, removes near-duplicates,
pseudonymizes PII, and packs the remaining texts into sequences.
Each stage writes its output to Parquet, and the next stage reads it back.

All stages process texts of any length without truncation, accept null and duplicate ids, and
return an empty table for empty input. Every stage except packing passes extra columns through
unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from tabsift.llm import jobs
from tabsift.llm.language import LanguageModel
from tabsift.llm.packing import SequencePacker
from tabsift.llm.simhash import drop_near_duplicates
from tabsift.sources.filesystem import TempPathManager
from tabsift.sources.outputs import JobOutput
from tabsift.workspace import get_scratch_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring >= 0.5 with the lexicon learned from the labels; keep null texts."""
    return jobs.learn_lexicon(spark, sf_dir).drop_toxic(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, empty or not in a corpus language, and correct ``lang``."""
    return LanguageModel.fit(jobs.read_corpus(spark, sf_dir)).keep_identified(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, and null texts remain null."""
    return jobs.pseudonymize(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return segments of 1,024-token sequences with their token ids; null text yields only EOS."""
    return jobs.add_checksums(
        SequencePacker().pack(docs, jobs.load_tokenizer(spark, "byte_bpe_50k.json"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_per_group),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    If ``out_dir`` is set, every stage's output is saved there. Otherwise each intermediate table is
    deleted once the next is written, and the final table is kept until the application exits.
    """
    output = out_dir and JobOutput.open(spark, "corpus_pipeline", out_dir)
    docs = jobs.read_corpus(spark, sf_dir)
    temp_paths = TempPathManager(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        if output:
            docs = output.table(name, result)
        else:
            path = temp_paths.new(f"{get_scratch_dir(spark)}/{name}")
            docs = write_table(result, path)
            temp_paths.remove_all_but([path])
    return docs
