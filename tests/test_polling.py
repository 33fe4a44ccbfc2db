from __future__ import annotations

import io
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from meteospark.plans import polling
from meteospark.sources import service
from meteospark.sources.service import LiveService
from tests.builders import NOON, body, to_epoch_seconds, sorted_values, values

# Dummy API key and URL; these tests make no network requests.
API_KEY = "made-up-key-1234"
URL = "https://weather.example/current"


def stub_service(log_path, polled_at=NOON):
    """Return a stub service that logs each request to a file, returns 404 for "Nowhere" and raises for "Broken"."""
    response_body, api_key = body(), API_KEY

    def fake_get(url):
        params = parse_qs(urlsplit(url).query)
        (place,) = params["q"]
        with open(log_path, "a", encoding="utf-8") as file:
            file.write(f"{place}\n")
        if place.startswith("Broken"):
            raise OSError(f"cannot reach {url}")
        return (
            (404, None)
            if place.startswith("Nowhere") or params["appid"] != [api_key]
            else (200, response_body)
        )

    return LiveService(URL, polled_at, tasks=2, get=fake_get)


def test_poll_continues_after_failed_requests_and_does_not_leak_api_key(
    spark, tmp_path, capfd
):
    inbox = str(tmp_path / "inbox")
    log_path = tmp_path / "log"
    requests_df = polling.build_city_requests(
        spark, ["São & Co", "Nowhere", None, "Broken", "São & Co"], "XA"
    )
    assert polling.poll(requests_df, stub_service(log_path), API_KEY, inbox) == [
        "poll_20240110_120000"
    ]

    landed_df = polling.read_landed_responses(spark, inbox)
    base_seq = to_epoch_seconds(NOON) * 10**6
    assert sorted_values(landed_df, "ingest_seq", "request_id", "place") == [
        (base_seq + 1, 1, "São & Co,XA"),
        (base_seq + 4, 5, "São & Co,XA"),
    ]
    assert len(log_path.read_text(encoding="utf-8").splitlines()) == 4
    assert API_KEY not in str(values(landed_df)) + str(capfd.readouterr())


@pytest.mark.parametrize("key", [None, ""])
def test_missing_api_key_raises_before_any_request(spark, tmp_path, key):
    with pytest.raises(ValueError, match="access key"):
        polling.poll(
            polling.build_city_requests(spark),
            stub_service(tmp_path / "log"),
            key,
            str(tmp_path / "inbox"),
        )
    assert list(tmp_path.iterdir()) == []


def test_http_get_returns_status_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", None, io.BytesIO())

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.http_get(URL) == (429, None)


def test_http_get_decodes_body_as_utf8(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    monkeypatch.setattr(
        service, "urlopen", lambda url, timeout: FakeResponse("é".encode())
    )
    assert service.http_get(URL) == (200, "é")
