"""Reliability metrics for requests to a REST service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.runtime import spread
from tripyard.sources.pages import split_response_bodies


def summarize_reliability(responses: DataFrame) -> DataFrame:
    """Count attempts, failures by cause, and recovered and failed URLs per load and resource."""
    fault_columns = {
        "num_timeouts": "no_response",
        "num_http_errors": "http_error",
        "num_malformed": "malformed_body",
    }
    url_stats = (
        split_response_bodies(spread(responses))
        .groupBy("load_id", "resource", "url")
        .agg(
            F.count("*").alias("num_attempts"),
            *(
                F.count_if(F.col("fault") == fault).alias(name)
                for name, fault in fault_columns.items()
            ),
            F.min("response_id").alias("first_attempt"),
            F.expr("min(if(fault is null, response_id, null)) as first_success"),
        )
    )
    return url_stats.groupBy("load_id", "resource").agg(
        *(F.sum(name).alias(name) for name in ("num_attempts", *fault_columns)),
        F.count("*").alias("num_urls"),
        F.expr("count_if(first_success > first_attempt) as num_recovered_urls"),
        F.expr("count_if(first_success is null) as num_lost_urls"),
    )
