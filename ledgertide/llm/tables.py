"""Read corpus tables from a Parquet directory and checkpoint intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.sources.folders import Location, Workspace, unique_name

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class CheckpointStore(Workspace):
    """Truncates lineage by writing DataFrames to shared storage, where they survive executor loss."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to a temporary checkpoint for use inside the `with` block."""
        return _written(df, self.temporary(unique_name()))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to a checkpoint that remains readable after the `with` block."""
        return _written(df, self / unique_name())


def _written(df: DataFrame, folder: Location) -> DataFrame:
    df.write.option("parquet.block.size", 32 << 20).parquet(
        folder.uri, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)
