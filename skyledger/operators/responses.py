"""Parse and validate raw responses into flat readings.

A response that cannot be stored has a ``reason``, the first of these that applies:

* ``network``: no response was received;
* ``http``: the status is 400 or more;
* ``not_json``: the body is missing or is not JSON;
* ``malformed``: a section of the document is missing or has an invalid structure;
* ``null_key``: the document has no position or no timestamp.

The first three are *failed fetches*. A response without a reason is *storable*.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.documents import parse_body
from skyledger.functions.quality import has_key
from skyledger.functions.urls import mask_keys
from skyledger.schema import FIELDS_BY_NAME, KEY


def decode(responses: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Parse response bodies, adding ``failure`` (why a fetch failed), ``bad_sections`` and the requested columns."""
    status = F.col("http_status")
    request_failure = F.when(F.isnotnull("error") | status.isNull(), "network").when(
        status >= 400, "http"
    )
    return (
        responses.withColumn("_answer", F.when(request_failure.isNull(), F.col("body")))
        .select(
            *responses.columns,
            parse_body("_answer", [FIELDS_BY_NAME[name] for name in columns])
        )
        .withColumn("failure", request_failure.when(~F.col("is_json"), "not_json"))
        .drop("is_json")
    )


def classify_responses(responses: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Decode responses and add the rejection ``reason``, the key and the requested reading columns."""
    validation_error = F.when(F.col("bad_sections") != "", "malformed").when(
        ~has_key(), "null_key"
    )
    return decode(responses, dict.fromkeys([*KEY, *columns])).withColumn(
        "reason", F.coalesce("failure", validation_error)
    )


def filter_storable_responses(
    responses: DataFrame, columns: Iterable[str] = ()
) -> DataFrame:
    """Return storable responses with their key and the requested reading columns."""
    return classify_responses(responses, columns).filter(F.col("reason").isNull())


def flatten(
    responses: DataFrame, columns: Sequence[str] = tuple(FIELDS_BY_NAME)
) -> DataFrame:
    """Return ``ingest_seq`` and the flat reading of every well-formed document, including those with null keys."""
    return (
        decode(responses, columns)
        .filter("failure IS NULL AND bad_sections = ''")
        .select("ingest_seq", *columns)
    )


def get_rejected_responses(classified: DataFrame) -> DataFrame:
    """Return rejected responses, with the error text in ``detail`` and its API keys masked."""
    return (
        classified.filter(F.col("reason").isNotNull())
        .withColumn("detail", mask_keys("error"))
        .drop("error")
    )


def count_run_outcomes(classified: DataFrame) -> DataFrame:
    """Count each run's total responses and its rejections by category."""
    reason = F.col("reason")
    return classified.groupBy("run_id").agg(
        F.count("*").alias("responses"),
        F.count("failure").alias("failed_fetches"),
        F.count_if(reason == "malformed").alias("malformed"),
        F.count_if(reason == "null_key").alias("null_keys"),
    )
