"""Reading a whole paginated collection from a source that answers in the test's own process."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlparse

import pytest

from cinelake.sources.rest import RestCollectionReader, split_page

ROWS = 5000
STATE = {"total": True, "cap": 2000, "stop": ROWS, "timeouts": 0}


def answer(method, url, headers, body, timeout):
    if STATE["timeouts"]:
        STATE["timeouts"] -= 1
        raise TimeoutError("made up for the test")
    query = parse_qs(urlparse(url).query)
    offset, limit = int(query["offset"][0]), min(int(query["limit"][0]), STATE["cap"])
    page = {"data": [{"id": i} for i in range(offset, min(offset + limit, STATE["stop"]))]}
    if STATE["total"]:
        page["pagination"] = {"total": ROWS}
    return 200, json.dumps(page).encode()


def read(monkeypatch, **state):
    for key, value in state.items():
        monkeypatch.setitem(STATE, key, value)
    options = {"base_url": "http://source", "endpoint": "/ratings", "page_size": "5000", "backoff": "0", "transport": f"{__name__}:answer"}
    reader = RestCollectionReader(options)
    return [row[0] for part in reader.partitions() for row in reader.read(part)]


@pytest.mark.parametrize("state", [{}, {"total": False}, {"cap": 999, "total": False}, {"timeouts": 2}])
def test_every_record_is_read(monkeypatch, state):
    assert read(monkeypatch, **state) == list(range(ROWS))


def test_a_collection_shorter_than_its_total_fails(monkeypatch):
    with pytest.raises(RuntimeError, match="no records at offset 3000"):
        read(monkeypatch, stop=3000)


def test_records_keep_their_text():
    records = ['{"id": 1, "id": "two"}', '{"rating":4.50, "x": [1, {"data": "]"}]}', "null", '"\\u00e9, }"', "1e400"]
    for page in ('{"total": 5, "data": [%s]}', ' { "data" : [ %s ] , "pagination" : {"total" : 5} } '):
        fields, found = split_page(page % " , ".join(records))
        assert found == records
        assert (fields.get("total") or fields["pagination"]["total"]) == 5
    assert split_page("{}") == ({}, []) and split_page('{"data": []}')[1] == split_page('{"data": null}')[1] == []
    for broken in ("[]", '{"data": [1 2]}', '{"data": [1', '{"a" 1}', ""):
        with pytest.raises(ValueError):
            split_page(broken)
