"""Fetch URLs on the executors.

``connections`` sets the number of tasks, and therefore the maximum number of concurrent requests.
``opener`` replaces :func:`urllib.request.urlopen`, to add headers, credentials or a proxy.
:func:`download` and :func:`fetch_pages` repeat their requests each time their result is evaluated,
so materialize it before use.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException, IncompleteRead
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import DataFrame

from tripyard.filesystem import HadoopDirectory
from tripyard.operators.ordering import number_rows
from tripyard.operators.per_record import flat_map_records
from tripyard.schemas import RESPONSE_LOG_SCHEMA
from tripyard.sinks.files import CHUNK_BYTES, TaskFolder

_DOWNLOADS_SCHEMA = (
    "url string, target string, num_attempts bigint, last_status int, num_bytes bigint, "
    "sha256 string"
)
# Transient failures worth retrying; None represents a timeout or connection error.
_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client with retries and exponential backoff."""

    connections: int = 8
    attempts: int = 3
    timeout_seconds: float = 60
    backoff_seconds: float = 1
    opener: Callable = urlopen

    def get(
        self, url: str, body_handler: Callable[[Iterator[bytes]], bytes | None]
    ) -> Iterator[tuple]:
        """Yield each attempt's status and, on success, the result of ``body_handler``.

        Errors from ``body_handler`` itself, such as a full disk, propagate without a retry.
        """
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            try:
                with _wrap_network_errors():
                    response = self.opener(url, timeout=self.timeout_seconds)
                with response:
                    status = response.status or 200
                    result = (
                        body_handler(_iter_chunks(response)) if status == 200 else None
                    )
            except _FetchError as error:
                status, result = error.status, None
            yield status, result
            if status not in _RETRYABLE_STATUSES:
                return


def download(
    manifest_df: DataFrame, output_dir: str, client: HttpClient = HttpClient()
) -> DataFrame:
    """Stream each ``url`` to its ``target`` in ``output_dir``; return its status and file metadata.

    A download succeeded if its ``last_status`` is 200. Otherwise any existing file is unchanged.
    """
    uri = HadoopDirectory(manifest_df.sparkSession, output_dir).uri

    def fetch(entry: dict) -> list[dict]:
        destination = TaskFolder(uri)
        target = entry["target"]
        attempts = list(
            client.get(entry["url"], lambda chunks: destination.write(target, chunks))
        )
        outcome = {"num_attempts": len(attempts), "last_status": attempts[-1][0]}
        return [entry | outcome | destination.describe(target)]

    return _for_each_url(
        manifest_df.select("url", "target"), fetch, _DOWNLOADS_SCHEMA, client
    )


def fetch_pages(
    manifest_df: DataFrame,
    load_id: int,
    first_response_id: int = 0,
    client: HttpClient = HttpClient(),
) -> DataFrame:
    """Request each ``(resource, url)`` in the manifest and log every attempt with its body."""

    def fetch(entry: dict) -> list[dict]:
        first_id = first_response_id + (entry["position"] - 1) * client.attempts
        return [
            {
                "response_id": first_id + attempt,
                "load_id": load_id,
                "resource": entry["resource"],
                "url": entry["url"],
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "status": status,
                "body": (
                    None if body is None else body.decode("utf-8-sig", errors="replace")
                ),
            }
            for attempt, (status, body) in enumerate(client.get(entry["url"], b"".join))
        ]

    numbered_df = number_rows(
        manifest_df.select("resource", "url").distinct(), [], ["resource", "url"]
    )
    return _for_each_url(
        numbered_df.drop("previous"), fetch, RESPONSE_LOG_SCHEMA, client
    )


def _for_each_url(
    manifest_df: DataFrame,
    fetch: Callable[[dict], list[dict]],
    schema: str,
    client: HttpClient,
) -> DataFrame:
    return flat_map_records(
        manifest_df.repartition(client.connections), fetch, schema, 16
    )


class _FetchError(Exception):
    def __init__(self, status: int | None) -> None:
        self.status = status


@contextmanager
def _wrap_network_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, HTTPException) as error:
        raise _FetchError(
            error.code if isinstance(error, HTTPError) else None
        ) from error


def _iter_chunks(response) -> Iterator[bytes]:
    with _wrap_network_errors():
        while chunk := response.read(CHUNK_BYTES):
            yield chunk
        # read(size) does not raise if the connection drops before Content-Length bytes arrive.
        if getattr(response, "length", None):
            raise IncompleteRead(b"", response.length)
