"""Customer-metric jobs: upstream metrics, metrics from orders and their
factorisation into non-negative components."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators import factorization as nmf
from shopvalue.operators import metrics
from shopvalue.operators.segments import segment_profile as profile
from shopvalue.plans.inputs import orders
from shopvalue.session import checkpointed
from shopvalue.sources import tables

CUSTOMER = "billing_email"
RANK = 4
LOG = logging.getLogger(__name__)


def load_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upstream per-customer metrics, NaN read as NULL."""
    return tables.read_customer_metrics(spark, tables_dir)


def nonzero_ltv_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.nonzero_ltv_customers(tables.read_customer_metrics(spark, tables_dir))


def build_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.build_customer_metrics(
        orders(spark, tables_dir, "billing_email", "date_created", "total", "is_subscription"))


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean upstream metrics of subscribers (segment 1) and other customers (0)."""
    m = metrics.nonzero_ltv_customers(tables.read_customer_metrics(spark, tables_dir))
    seg = m.withColumn("segment", F.when(F.col("subscription_orders") > 0, 1).otherwise(0))
    return profile(seg, metrics.METRICS)


def upstream_metrics_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.upstream_check(tables.read_customer_metrics(spark, tables_dir),
                                  orders(spark, tables_dir, "billing_email", "total"))


def _factorised(m: DataFrame) -> nmf.Factorisation:
    """Fit on the rows a non-negative factorisation can take.

    Rows with a NULL or negative metric (a negative ltv, say) cannot be factorised;
    they are kept in the outputs with NULL weights and segment, and their number is logged.
    """
    fit = nmf.factorise(m, metrics.METRICS, k=RANK)
    if fit.left_out:
        LOG.warning("%d of %d customers stay out of the factorisation: a metric is missing or negative",
                    fit.left_out, fit.left_out + fit.customers)
    return fit


def _upstream(spark, tables_dir):
    """The customers to factorise, written once as several passes read them."""
    return checkpointed(metrics.nonzero_ltv_customers(tables.read_customer_metrics(spark, tables_dir)))


def nmf_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings of four non-negative components of the non-zero-ltv customer metrics."""
    return nmf.components_frame(spark, _factorised(_upstream(spark, tables_dir)).components, metrics.METRICS)


def nmf_fit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row on the fit behind the components: customers fitted and left out, passes, and whether it converged."""
    fit = _factorised(_upstream(spark, tables_dir))
    return spark.createDataFrame([(fit.customers, fit.left_out, fit.passes, fit.converged, fit.squared_error)],
                                 "customers long, left_out long, passes int, converged boolean, squared_error double")


def nmf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _upstream(spark, tables_dir)
    w = nmf.nmf_weights(m, metrics.METRICS, _factorised(m).components)
    return w.select(CUSTOMER, *[F.col("weights")[j].alias(f"w{j}") for j in range(RANK)])


def nmf_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _upstream(spark, tables_dir)
    w = nmf.nmf_weights(m, metrics.METRICS, _factorised(m).components)
    return w.select(CUSTOMER, nmf.dominant_component().alias("segment"))


def _nmf_profile(m: DataFrame) -> DataFrame:
    w = nmf.nmf_weights(m, metrics.METRICS, _factorised(m).components)
    return profile(w.withColumn("segment", nmf.dominant_component()), metrics.METRICS)


def nmf_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean metrics per dominant component (segment NULL: rows that could not be factorised)."""
    return _nmf_profile(_upstream(spark, tables_dir))


def nmf_profile_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factorisation profile on metrics rebuilt from the order table."""
    built = metrics.build_customer_metrics(
        orders(spark, tables_dir, "billing_email", "date_created", "total", "is_subscription"))
    return _nmf_profile(checkpointed(metrics.nonzero_ltv_customers(built)))
