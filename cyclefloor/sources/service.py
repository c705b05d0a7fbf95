"""Executor-side client for downloading series from a remote service."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

RESPONSE_SCHEMA = pa.schema(
    {
        "series_id": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "found": pa.bool_(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


class Response(NamedTuple):
    """A response's status and body. The status is ``None`` after a timeout or connection error."""

    status: int | None
    body: str | None


def open_url(url: str, timeout: float) -> Response | None:
    """Fetch an ``http``, ``https`` or ``file`` URL; return ``None`` if the file does not exist.

    Errors are returned as responses because an exception would leak the URL, including the access
    key, into the logs.
    """
    try:
        with urlopen(url, timeout=timeout) as response:
            status = response.status or HTTPStatus.OK
            content = response.read()
    except HTTPError as error:
        return Response(error.code, None)
    except URLError as error:
        return (
            None
            if isinstance(error.reason, FileNotFoundError)
            else Response(None, None)
        )
    except (OSError, HTTPException, ValueError):
        return Response(None, None)
    try:
        return Response(int(status), content.decode("utf-8"))
    except UnicodeDecodeError:
        return Response(int(status), None)


@dataclass(frozen=True)
class SeriesService:
    """Client for fetching the history of a series.

    ``url_template`` contains ``{series_id}`` and, if the service requires it, ``{access_key}``. The
    key is substituted just before each request and never appears in query plans, tables or
    messages. ``connections`` limits the number of concurrent requests across the cluster.
    """

    url_template: str
    access_key: str = field(default="", repr=False)
    connections: int = 8
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    transport: Callable[[str, float], Response | None] = open_url

    def request(self, series_id: str) -> Response | None:
        """Fetch a series, retrying with backoff on timeouts, throttling and server errors."""
        url = self.url_template.format(
            series_id=quote(series_id, safe=""),
            access_key=quote(self.access_key, safe=""),
        )
        response = self.transport(url, self.timeout_seconds)
        for retry in range(self.attempts - 1):
            if response is None or not _is_transient(response.status):
                break
            time.sleep(self.backoff_seconds * 2**retry)
            response = self.transport(url, self.timeout_seconds)
        return response


def download_series(series_ids: DataFrame, service: SeriesService) -> DataFrame:
    """Fetch one response per ``series_id`` row. Every action on the result repeats the requests."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for series_id in batch.column("series_id").to_pylist():
                response = service.request(series_id)
                status, body = response or (None, None)
                row = [series_id, datetime.now(UTC), response is not None, status, body]
                yield pa.record_batch(
                    [[value] for value in row], schema=RESPONSE_SCHEMA
                )

    partitioned_ids = series_ids.select("series_id").repartition(service.connections)
    return partitioned_ids.mapInArrow(
        fetch_partition, from_arrow_schema(RESPONSE_SCHEMA)
    )


def _is_transient(status: int | None) -> bool:
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
