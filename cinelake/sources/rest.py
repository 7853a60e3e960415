"""A paginated REST collection as a distributed Spark scan.

The driver logs in once for a bearer token and asks for the first page to
learn ``total``; the offset range is then split into input partitions and
executors fetch their pages in parallel, each request with a timeout and
retries with exponential backoff on 429, 500, 502, 503 and 504.  Other HTTP
errors fail the task.  A collection that reports no total is read by one
partition that follows ``next`` offsets.

Rows are ``seq`` (offset of the record in the collection), ``fetched_at``
and ``body`` (the record's text exactly as served).  The HTTP transport is a
pluggable ``module:function`` so the scan can run against any client;
credentials travel only in the reader's options and are never logged.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
import re
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "seq bigint, fetched_at timestamp, body string"
RETRY_STATUSES = (429, 500, 502, 503, 504)
FORMAT = "cinelake_rest"


def urllib_transport(method: str, url: str, headers: dict, body: bytes | None, timeout: float) -> tuple[int, bytes]:
    """Plain HTTP(S) with the standard library: returns (status, response body)."""
    req = urllib.request.Request(url, data=body, headers=headers, method=method)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read() or b""


def _load(spec: str):
    module, _, fn = spec.partition(":")
    return getattr(importlib.import_module(module), fn)


@dataclass
class _Client:
    base_url: str
    transport: str
    timeout: float
    retries: int
    backoff: float
    token: str | None = None

    def call(self, method: str, path: str, payload: dict | None = None) -> str:
        send = _load(self.transport)
        headers = {"Accept": "application/json"}
        body = None
        if payload is not None:
            body = json.dumps(payload).encode("utf-8")
            headers["Content-Type"] = "application/json"
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        url = self.base_url.rstrip("/") + path
        for attempt in range(self.retries + 1):
            try:
                status, data = send(method, url, headers, body, self.timeout)
            except OSError:  # a timeout or a dropped connection
                if attempt == self.retries:
                    raise
                time.sleep(self.backoff * (2**attempt))
                continue
            if status in RETRY_STATUSES and attempt < self.retries:
                time.sleep(self.backoff * (2**attempt))
                continue
            if status >= 400:
                raise RuntimeError(f"{method} {path} failed with HTTP {status}")
            return data.decode("utf-8")
        raise RuntimeError(f"{method} {path} failed after {self.retries} retries")

    def page(self, endpoint: str, offset: int, limit: int) -> tuple[dict, list[str]]:
        sep = "&" if "?" in endpoint else "?"
        return split_page(self.call("GET", f"{endpoint}{sep}limit={limit}&offset={offset}"))


def split_page(text: str) -> tuple[dict, list[str]]:
    """The fields around a page's records, and the text of each record in ``data`` as served.

    Records are not written anew, so that a repeated key or an odd number reaches validation.
    """
    decoder, blank = json.JSONDecoder(), re.compile(r"[ \t\r\n]*")
    fields, records = {}, []

    def after(at: int, sign: str) -> int:
        """The next place with content after ``sign``."""
        if text[at : at + 1] != sign:
            raise ValueError(f"a page of records needs '{sign}' at character {at}")
        return blank.match(text, at + 1).end()

    def value(at: int) -> tuple[object, int, int]:
        """The JSON value at ``at``, its end and the next place with content."""
        found, end = decoder.raw_decode(text, at)
        return found, end, blank.match(text, end).end()

    at = after(blank.match(text).end(), "{")
    while text[at : at + 1] != "}":
        name, _, at = value(at if not fields and not records else after(at, ","))
        at = after(at, ":")
        if name == "data" and text[at : at + 1] == "[":
            at = after(at, "[")
            while text[at : at + 1] != "]":
                start = at if not records else after(at, ",")
                _, end, at = value(start)
                records.append(text[start:end])
            at = after(at, "]")
            fields[name] = None
        else:
            fields[name], _, at = value(at)
    return fields, records


class _Range(InputPartition):
    def __init__(self, start: int, end: int | None):
        super().__init__((start, end))
        self.start = start
        self.end = end


class RestCollectionReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.endpoint = options["endpoint"]
        self.page_size = int(options.get("page_size", 2000))
        self.max_partitions = int(options.get("max_partitions", 64))
        self.client = _Client(
            base_url=options["base_url"],
            transport=options.get("transport", f"{__name__}:urllib_transport"),
            timeout=float(options.get("timeout", 5)),
            retries=int(options.get("retries", 3)),
            backoff=float(options.get("backoff", 1.0)),
        )
        login = options.get("login_path")
        if login:
            reply = json.loads(self.client.call("POST", login, {"username": options.get("user"), "password": options.get("password")}))
            self.client.token = reply.get("access_token") or reply.get("token")
        first, _ = self.client.page(self.endpoint, 0, self.page_size)
        self.total = first.get("total", (first.get("pagination") or {}).get("total"))

    def partitions(self):
        if self.total is None:
            return [_Range(0, None)]
        pages = max(1, -(-int(self.total) // self.page_size))
        per_part = max(1, -(-pages // self.max_partitions))
        step = per_part * self.page_size
        return [_Range(s, min(s + step, int(self.total))) for s in range(0, max(int(self.total), 1), step)]

    def read(self, partition: _Range):
        offset = partition.start
        while partition.end is None or offset < partition.end:
            limit = self.page_size if partition.end is None else min(self.page_size, partition.end - offset)
            _, records = self.client.page(self.endpoint, offset, limit)
            fetched = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            for i, record in enumerate(records):
                yield (offset + i, fetched, record)
            if not records:
                if partition.end is not None:
                    raise RuntimeError(f"{self.endpoint} has no records at offset {offset}, but reported {self.total}")
                break
            offset += len(records)  # a page may be shorter than asked for; only an empty one is the end


class RestCollectionSource(DataSource):
    """Spark data source ``cinelake_rest``; options: base_url, endpoint, page_size, login_path, user,
    password, timeout, retries, backoff, transport, max_partitions."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return RestCollectionReader(dict(self.options))


def read_collection(spark: SparkSession, base_url: str, endpoint: str, **options) -> DataFrame:
    """Read one whole collection; register the source on first use."""
    from cinelake import session

    session.ship_package(spark)
    spark.dataSource.register(RestCollectionSource)
    reader = spark.read.format(FORMAT).option("base_url", base_url).option("endpoint", endpoint)
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, str(value))
    return reader.load()


def collection_total(base_url: str, endpoint: str, **options) -> int | None:
    """The total the collection reports on its first page (after login), or None when it reports none.

    Comparing it with the rows of a finished scan shows whether pages were
    lost or repeated while the source changed under the parallel reads.
    """
    opts = {"base_url": base_url, "endpoint": endpoint}
    opts.update({k: str(v) for k, v in options.items() if v is not None})
    total = RestCollectionReader(opts).total
    return None if total is None else int(total)
