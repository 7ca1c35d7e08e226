"""Filter URLs by allow and block rules on hosts and paths.

The rules form a trie over the host's labels from the last to the first and,
below a host, over the path's segments.  A rule holds for its host and all
subdomains if the URL's path starts with the rule's path.  The longest match
decides: more host labels first, then more of the path.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z in lower case; the path follows up to ``?``, ``#`` or the end.

Defined results: for null and for URLs without ``://`` both are empty and no rule
fits; URLs without a fitting rule get the default verdict; repeated rows get
equal results.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: The trie is sent to every task; a longer list belongs in a table that is joined on the host.
MOST_RULES = 1_000_000
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Rule = tuple[str, str, str]


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


class RuleTrie:
    """Nodes by label or segment; ``None`` leads from a host to its paths.

    A rule's last segment may end inside a URL's segment, so it is kept apart as
    an open end of the node above it.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for count, (verdict, host, path) in enumerate(rules, 1):
            if count > MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} rules")
            node = self.root
            for label in reversed(host.translate(LOWER).split(".")):
                node = node.setdefault(label, {})
            *whole, last = path.split("/")
            node = node.setdefault(None, {})
            for segment in whole:
                node = node.setdefault(segment, {})
            node.setdefault(("open end",), {})[last] = (host + path, verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Rule and verdict of the longest match, or None twice."""
        found, node = (None, None), self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._match_path(node.get(None), path) or found
        return found

    @staticmethod
    def _match_path(node: dict | None, path: str) -> tuple[str, str] | None:
        found = None
        for segment in path.split("/"):
            if node is None:
                break
            ends = node.get(("open end",), {})
            found = next((ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in ends), found)
            node = node.get(segment)
        return found


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page; ``rules`` are (verdict, host, path)."""
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            found = [trie.value.match(host, path) if host else (None, None) for host, path in parts]
            columns = ([h for h, _ in parts], [p for _, p in parts], [r for r, _ in found], [v or default for _, v in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
