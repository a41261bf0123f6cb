"""Tests for downloads and page requests against a stubbed HTTP service. No ports are opened."""

import io
from urllib.error import HTTPError

import pytest

from tests.support import assert_same_rows, create_df
from tripyard.sinks.files import TaskFolder
from tripyard.sources.http import HttpClient, download, fetch_pages


def scripted_client(outcomes_by_url: dict[str, list]) -> HttpClient:
    """Build a client that replays each URL's outcomes in order: a body, error status, "timeout" or "cut off"."""

    def opener(url: str, timeout: float):
        outcome = outcomes_by_url[url].pop(0)
        if isinstance(outcome, int):
            raise HTTPError(url, outcome, "error", {}, None)
        if outcome == "timeout":
            raise TimeoutError
        response = io.BytesIO(b"half" if outcome == "cut off" else outcome)
        response.status, response.length = 200, 4 if outcome == "cut off" else 0
        return response

    return HttpClient(connections=2, attempts=2, backoff_seconds=0, opener=opener)


def test_failed_download_preserves_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_bytes(b"old")
    client = scripted_client(
        {"a": [503, b"\0new\xff"], "b": ["cut off"] * 2, "c": [404]}
    )
    manifest = create_df(
        spark, [(name, name) for name in "abc"], "url string, target string"
    )
    report = download(manifest, str(tmp_path), client).drop("target", "sha256")
    assert_same_rows(report, [("a", 2, 200, 5), ("b", 2, None, 3), ("c", 1, 404, None)])
    assert {f.name: f.read_bytes() for f in tmp_path.iterdir()} == {
        "a": b"\0new\xff",
        "b": b"old",
    }


def test_fetch_pages_logs_every_attempt(spark):
    client = scripted_client({"a": ["timeout", '["é"]'.encode()], "b": [429, 500]})
    manifest = create_df(
        spark, [("r", "a"), ("r", "b"), ("r", "a")], "resource string, url string"
    )
    response_log = fetch_pages(manifest, 7, 100, client).select(
        "response_id", "url", "status", "body"
    )
    expected = [
        ("a", None, None),
        ("a", 200, '["é"]'),
        ("b", 429, None),
        ("b", 500, None),
    ]
    assert_same_rows(
        response_log,
        [(response_id, *row) for response_id, row in enumerate(expected, start=100)],
    )


@pytest.mark.parametrize("target", ["../outside", "a/../../outside", "/absolute"])
def test_write_rejects_path_traversal(tmp_path, target):
    with pytest.raises(ValueError, match="outside the folder"):
        TaskFolder(tmp_path.as_uri()).write(target, [b""])


def test_disk_full_error_is_not_treated_as_timeout():
    def failing_consumer(_):
        raise OSError("No space left on device")

    with pytest.raises(OSError, match="No space"):
        list(scripted_client({"a": [b"body"]}).get("a", failing_consumer))
