"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose
labels are used to train the two filters. The first stage drops null and empty texts as too short.
When run standalone, later stages handle these texts, null ids and duplicate rows as documented by
their operators. Every stage except the last preserves its input columns, regardless of their names.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesift.errors import InputError
from swipesift.llm import packing, simhash, substring_dedup
from swipesift.llm.quality import QualityModel
from swipesift.llm.queries import toxicity_model, trusted_documents
from swipesift.llm.tables import read_documents
from swipesift.session import build_session
from swipesift.sources import files
from swipesift.sources.workspace import new_scratch_path, temporary_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and resemble the trusted documents."""
    model = QualityModel.fit(docs, trusted_documents(spark, sf_dir))
    return model.judge(_nest_input_columns(docs)).where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as non-toxic after deobfuscation."""
    model = toxicity_model(spark, sf_dir)
    return model.score(_nest_input_columns(docs)).where("predicted = 0").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the first document per cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that duplicate at least 100 bytes of earlier text, and update `n_chars`.

    Documents that become empty are dropped. Documents without duplicate substrings are unchanged.
    """
    has_removals = F.col("n_removed") > 0
    text = F.col("kept_text")
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    deduped_df = substring_dedup.remove_repeats(_nest_input_columns(docs)).where(
        ~has_removals | (text != "")
    )
    nested_df = deduped_df.select(
        F.when(has_removals, updated_row).otherwise(F.col("row")).alias("row")
    )
    return nested_df.select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return segments with token ids and checksums."""
    return packing.pack_sequences(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage is checkpointed under its name in `output_dir` (default: the shared workspace). An
    interrupted run resumes after its last completed stage, unless the inputs have changed.
    """
    folder = output_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    _register_inputs(spark, folder, sf_dir)
    for name, stage in STAGES:
        docs = _load_or_create_table(
            spark, folder, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def _register_inputs(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Record or validate input fingerprints so that an output folder never mixes two corpora."""
    table_names = ("documents", "labels")
    manifest_path = f"{folder}/_inputs.json"
    fingerprints = {
        name: files.fingerprint(spark, f"{data_dir}/{name}.parquet")
        for name in table_names
    }
    if not files.exists(spark, manifest_path):
        if files.list_names(spark, folder):
            raise InputError(f"{folder} holds something else; name a new folder.")
        files.write_json(spark, manifest_path, fingerprints)
    elif files.read_json(spark, manifest_path) != fingerprints:
        raise InputError(f"{folder} holds stages of other inputs; name a new folder.")


def _load_or_create_table(
    spark: SparkSession, folder: str, name: str, make: Callable[[], DataFrame]
) -> DataFrame:
    """Read a table, creating it if missing. Writes are staged and renamed only when complete."""
    if not files.exists(spark, f"{folder}/{name}"):
        with temporary_scratch(spark), files.temporary_folder(
            spark, folder
        ) as staging_dir:
            make().write.parquet(f"{staging_dir}/{name}")
            files.rename(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with operator output columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def main() -> None:
    """Run or resume the pipeline and assemble the packed segments into the `sequences` table."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    args, spark = parser.parse_args(), build_session()
    segments_df = run(spark, args.data, args.output)
    _load_or_create_table(
        spark, args.output, "sequences", partial(packing.padded_sequences, segments_df)
    )


if __name__ == "__main__":
    main()
