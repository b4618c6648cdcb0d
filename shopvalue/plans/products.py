"""Product-profile jobs: the customer x product matrix and its distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.functions.columns import year_month
from shopvalue.operators import products as prod
from shopvalue.operators import segments
from shopvalue.plans.inputs import clean_lines, products
from shopvalue.session import checkpointed

CUSTOMER = "billing_email"


def _matrix(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    slugs = products(spark, tables_dir)
    lines = clean_lines(spark, tables_dir, "billing_email", "base_product", "quantity")
    return prod.product_matrix(lines, slugs), slugs


def _written_matrix(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The product matrix written once, for jobs that read it several times."""
    m, slugs = _matrix(spark, tables_dir)
    return checkpointed(m), slugs


def product_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each profiled product per customer, 0 where none."""
    return _matrix(spark, tables_dir)[0]


def product_mean_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, slugs = _matrix(spark, tables_dir)
    return prod.column_mean_std(m, slugs)


def standardized_product_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, slugs = _written_matrix(spark, tables_dir)
    return prod.standardize(m, slugs)


def log_product_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, slugs = _matrix(spark, tables_dir)
    return prod.log_transform(m, slugs)


def boxcox_lambdas(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, slugs = _matrix(spark, tables_dir)
    return prod.boxcox_lambdas(m, slugs)


def boxcox_product_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product matrix with every column Box-Cox transformed by its fitted power."""
    m, slugs = _written_matrix(spark, tables_dir)
    return prod.boxcox_transform(m, slugs, prod.fit_boxcox(m, slugs))


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, slugs = _matrix(spark, tables_dir)
    return prod.pair_counts(m, slugs)


def product_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    m, slugs = _matrix(spark, tables_dir)
    return prod.kernel_density(m, slugs)


def product_monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines and distinct buyers per product and month."""
    lines = clean_lines(spark, tables_dir, "billing_email", "date_created", "base_product",
                        "quantity")
    return (lines.filter(F.col("date_created").isNotNull())
            .groupBy("base_product", year_month("date_created").alias("year_month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.count("*").alias("lines"),
                 F.count_distinct(CUSTOMER).alias("customers")))


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four segments of customers by standardized product mix (seed 123)."""
    m, slugs = _written_matrix(spark, tables_dir)
    return segments.kmeans_segments(m, slugs, k=4, seed=123).select(CUSTOMER, "segment")


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1 .. 10 on the raw matrix (seed 333)."""
    m, slugs = _matrix(spark, tables_dir)
    return segments.kmeans_elbow(m, slugs, ks=range(1, 11), seed=333).select("k", "sse")


def kmeans_elbow_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same on the standardized matrix, which is what the segments are fitted on, with the centres."""
    m, slugs = _written_matrix(spark, tables_dir)
    return segments.kmeans_elbow(prod.standardize(m, slugs), sorted(slugs), ks=range(1, 11), seed=333)


def kmeans_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unscaled units per product and k-means segment."""
    m, slugs = _written_matrix(spark, tables_dir)
    seg = segments.kmeans_segments(m, slugs, k=4, seed=123)
    return segments.segment_profile(seg, slugs).withColumnRenamed("mean_value", "mean_units")
