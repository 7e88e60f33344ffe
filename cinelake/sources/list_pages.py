"""The pages of a ranked list as a Spark data source.

    spark.dataSource.register(ListPages)
    rows = (
        spark.read.format("list_pages").schema("page bigint, position bigint, id bigint, title string")
        .option("url", "https://host/list?page={page}").load()
    )

Page 1 tells how many pages there are; each further page is a partition of its own.  The
answer to page 1 (a few entries) travels with its partition, so each page is requested once
per use of the rows.  Write them to a table before using them more than once.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from cinelake.sources.paginated import MAX_PAGES


@dataclass
class Page(InputPartition):
    """A page to read, with its entries where they are known already."""

    number: int
    results: list[dict] | None = None


class ListPages(DataSource):
    """Entries of a list endpoint that answers with ``results`` and ``total_pages``.

    Options: ``url`` with ``{page}`` in it, ``token`` (sent as a bearer token), ``maxPages``
    (default 50) and ``timeout`` in seconds (default 30).  The schema may name ``page``,
    ``position`` (from 0) and any plain fields of the entries; absent fields are null.
    """

    @classmethod
    def name(cls) -> str:
        return "list_pages"

    def schema(self) -> str:
        return "page bigint, position bigint, id bigint, title string, popularity double"

    def reader(self, schema: StructType) -> DataSourceReader:
        return PageReader(self, schema)

    def answer(self, page: int) -> dict:
        """What the endpoint says to a request for one page."""
        headers = {"Authorization": f"Bearer {self.options['token']}"} if "token" in self.options else {}
        request = urllib.request.Request(self.options["url"].replace("{page}", str(page)), headers=headers)
        with urllib.request.urlopen(request, timeout=float(self.options.get("timeout", 30))) as response:
            return json.loads(response.read().decode("utf-8"))


class PageReader(DataSourceReader):
    def __init__(self, source: ListPages, schema: StructType):
        self.source = source
        self.fields = [(f.name, f.dataType.typeName()) for f in schema.fields]

    def partitions(self) -> list[Page]:
        first = self.source.answer(1)
        last = min(first.get("total_pages", 1), int(self.source.options.get("maxPages", MAX_PAGES)))
        return [Page(1, first.get("results", [])), *(Page(n) for n in range(2, last + 1))]

    def read(self, partition: Page) -> Iterator[tuple]:
        results = partition.results
        if results is None:
            results = self.source.answer(partition.number).get("results", [])
        for position, entry in enumerate(results):
            row = {**entry, "page": partition.number, "position": position}
            # JSON writes whole numbers without a point, also where the column is a double.
            yield tuple(float(row[n]) if kind == "double" and row.get(n) is not None else row.get(n) for n, kind in self.fields)
