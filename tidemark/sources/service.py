"""Spark source for the external lookup service: sends a DataFrame of requests and returns the responses."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.crypto import hmac_sha512
from tidemark.operators.lookups import build_query_string, sorted_values
from tidemark.sources.transport import (
    Request,
    Transport,
    http_transport,
    send_with_retries,
)

DETAILS_ENDPOINT = "/v1/entity/details"
OUTCOME_SCHEMA = "statuses array<int>, body string, finished_at timestamp_ntz"
# Tasks yield responses in batches of this size to limit memory usage.
_RESPONSES_PER_BATCH = 200


@dataclass(frozen=True)
class Credentials:
    """Client ID and secret, stripped of whitespace. Missing or empty values raise ``ValueError``."""

    client_id: str
    client_secret: str = field(repr=False)

    def __post_init__(self) -> None:
        for name in ("client_id", "client_secret"):
            value = (getattr(self, name) or "").strip()
            if not value:
                raise ValueError(f"The lookup service's {name} is missing or empty")
            object.__setattr__(self, name, value)

    def sign(self, payload: Column, endpoint: str = DETAILS_ENDPOINT) -> Column:
        """Return the HMAC-SHA512 of the client ID, endpoint and ``payload``, concatenated without separators."""
        return hmac_sha512(
            self.client_secret.encode(), concat(lit(self.client_id + endpoint), payload)
        )


@dataclass(frozen=True)
class LookupService:
    """Client that sends signed requests via ``transport``, up to ``attempts`` times with a pause before each attempt.

    ``connections`` sets the number of concurrent tasks (one per core by default), which limits the rate to
    ``connections / pause_seconds`` requests per second. A retried task resends its requests.

    ``post`` and ``get`` are lazy: write the result to a table, or every action on it will repeat the requests.
    """

    base_url: str
    credentials: Credentials
    transport: Transport = http_transport
    endpoint: str = DETAILS_ENDPOINT
    attempts: int = 3
    pause_seconds: float = 0.5
    connections: int | None = None

    def __post_init__(self) -> None:
        if not (self.base_url or "").strip() or self.credentials is None:
            raise ValueError("The lookup service needs a base_url and credentials")

    def post(self, requests_df: DataFrame, body: Column) -> DataFrame:
        """POST each row's JSON ``body``, adding ``statuses``, response ``body`` and ``finished_at`` columns."""
        return self._send(requests_df, self._call("POST", lit(""), body, signed=body))

    def get(self, requests_df: DataFrame, params: Column) -> DataFrame:
        """Send a GET request per row with the query parameter map ``params``. Adds the same columns as ``post``."""
        query = concat(lit("?"), build_query_string(params))
        null_body = lit(None).cast("string")
        return self._send(
            requests_df,
            self._call("GET", query, null_body, signed=sorted_values(params)),
        )

    def _call(self, method: str, query: Column, body: Column, signed: Column) -> Column:
        headers = struct(
            lit("application/json").alias("Content-Type"),
            lit(self.credentials.client_id).alias("X-Client-Id"),
            self.credentials.sign(signed, self.endpoint).alias("X-Signature"),
        )
        url = concat(lit(self.base_url.strip().rstrip("/") + self.endpoint), query)
        return struct(
            lit(method).alias("method"),
            url.alias("url"),
            headers.alias("headers"),
            body.alias("body"),
        )

    def _send(self, requests_df: DataFrame, request_col: Column) -> DataFrame:
        outcome_fields = StructType.fromDDL(OUTCOME_SCHEMA)
        outcome_schema = to_arrow_schema(outcome_fields)
        send = partial(
            send_with_retries,
            self.transport,
            attempts=self.attempts,
            pause_seconds=self.pause_seconds,
        )

        def send_request(row: dict) -> dict:
            statuses, text = send(Request(**row.pop("_call"), row=row))
            return {
                "statuses": statuses,
                "body": text,
                "finished_at": datetime.now(UTC).replace(tzinfo=None),
            }

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                    inputs = chunk.drop_columns("_call")
                    outcomes = map(send_request, chunk.to_pylist())
                    outputs = pa.RecordBatch.from_pylist(list(outcomes), outcome_schema)
                    yield pa.record_batch(
                        inputs.columns + outputs.columns,
                        inputs.schema.names + outputs.schema.names,
                    )

        num_partitions = (
            self.connections or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        prepared_df = requests_df.repartition(num_partitions).withColumn(
            "_call", request_col
        )
        return prepared_df.mapInArrow(
            send_batches,
            StructType([*requests_df.schema.toNullable(), *outcome_fields]),
        )
