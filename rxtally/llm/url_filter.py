"""Allow or block pages by URL, using a longest-match lookup in a broadcast trie of rules."""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from rxtally.llm.batches import collect_distinct_chunks, carrying_any_names
from rxtally.llm.scratch import checkpoint_to_scratch

ALLOW, BLOCK = "allow", "block"

# Matches compare field by field, so the longer rule wins, then the longer host, and then "block" over "allow".
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"
_ARROW_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches the userinfo before the host, and any trailing dots and port after it.
_HOST_CLEANUP_PATTERN = r"(?s)\A.*@|(?<!\.)\.*+(:[0-9]*+)?\z"

Match = tuple[int, int, str, str]


class RuleTrie(NamedTuple):
    """Trie whose `edges` lead from root node 0 through reversed host labels, then slash-terminated path segments.

    A rule's stub is the rest of its path after the last slash, and is often empty. `stubs` indexes each node's matches
    by stub length, then by stub.
    """

    edges: dict[tuple[int, str], int]
    stubs: dict[int, dict[int, dict[str, Match]]]

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, str]]) -> "RuleTrie":
        edges, stubs = {}, {}
        for host, path, verdict in rules:
            if verdict not in (ALLOW, BLOCK) or "/" in host:
                raise ValueError(
                    f"a rule needs a host without a slash, and allow or block: {(host, path, verdict)}"
                )
            *segments, stub = path.split("/")
            node = 0
            for edge_label in (
                *_reversed_host_labels(host),
                *(f"{segment}/" for segment in segments),
            ):
                node = edges.setdefault((node, edge_label), len(edges) + 1)
            match = (len(host) + len(path), len(host), verdict, host + path)
            matches_by_stub = stubs.setdefault(node, {}).setdefault(len(stub), {})
            matches_by_stub[stub] = max(match, matches_by_stub.get(stub, match))
        return cls(edges, stubs)

    def matches(self, host: str, path: str) -> Iterator[Match]:
        """Yield every matching rule. Lookup cost depends on the URL, not on the number of rules."""
        host_node = 0
        labels = iter(_reversed_host_labels(host))
        segments = path.split("/")
        while host_node is not None:
            path_node = host_node
            for segment in segments:
                for length, matches_by_stub in self.stubs.get(path_node, {}).items():
                    if match := matches_by_stub.get(segment[:length]):
                        yield match
                if (path_node := self.edges.get((path_node, f"{segment}/"))) is None:
                    break
            host_node = self.edges.get((host_node, next(labels, None)))


@carrying_any_names
def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    part_bytes: int = 16 << 20,
    carry: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the longest matching `rule`, and the `verdict`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the page's path.
    A null or empty host or path is a wildcard, duplicate rules count once, and any verdict other than allow or block
    is rejected. Ties between equally long rules go to the longer host, and then to block.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased, and the path continues to the
    next "?" or "#". Both are empty if the URL is null or has no "://". If no rule matches the raw URL, `rule` is null
    and the URL is retried in normalised form: without userinfo, port and trailing dots, and with "/" for an empty path.
    A match on that form is returned as `fallback_rule` and sets the verdict; otherwise `default` applies. URLs are
    never truncated.

    Pages are never shuffled. The rules are sized and broadcast in chunks of about `part_bytes`. Each additional chunk
    costs a pass over a scratch table of the URLs and `carry` columns, so carry only ids if the rules span many chunks.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    null_match = lit(None).cast(_MATCH_SCHEMA)
    urls_df = pages.select(*carry, _ascii_lower(host).alias("host"), path.alias("path"))
    urls_df = urls_df.withColumns({"written": null_match, "plain": null_match})
    rule_host, rule_path = (coalesce(name, lit("")) for name in ("host", "path"))
    normalised_rules = rules.select(
        _ascii_lower(rule_host).alias("host"), rule_path.alias("path"), "verdict"
    )
    normalised_url = regexp_replace("host", _HOST_CLEANUP_PATTERN, ""), expr(
        "if(path = '', '/', path)"
    )
    for chunk_index, chunk in enumerate(
        collect_distinct_chunks(normalised_rules, part_bytes)
    ):
        trie = RuleTrie.of(zip(*chunk.to_pydict().values()))
        matches = _make_longest_match_udf(
            pages.sparkSession.sparkContext.broadcast(tuple(trie))
        )("host", "path", *normalised_url)
        urls_df = (
            checkpoint_to_scratch(urls_df) if chunk_index else urls_df
        ).withColumn("found", matches)
        urls_df = urls_df.withColumns(
            {form: greatest(form, f"found.{form}") for form in ("written", "plain")}
        )
    return urls_df.select(
        *carry,
        "host",
        "path",
        col("written.rule").alias("rule"),
        coalesce("written.verdict", "plain.verdict", lit(default)).alias("verdict"),
        when(isnull("written"), col("plain.rule")).alias("fallback_rule"),
    )


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _make_longest_match_udf(broadcast_trie: Broadcast):
    """Build a UDF that returns the longest matching rule for both the raw and the normalised form of a URL."""

    @arrow_udf(f"struct<written: {_MATCH_SCHEMA}, plain: {_MATCH_SCHEMA}>")
    def find_longest_match(
        hosts: pa.Array,
        paths: pa.Array,
        normalised_hosts: pa.Array,
        normalised_paths: pa.Array,
    ) -> pa.Array:
        trie = RuleTrie(*broadcast_trie.value)
        raw_urls = list(zip(hosts.to_pylist(), paths.to_pylist()))
        normalised_urls = list(
            zip(normalised_hosts.to_pylist(), normalised_paths.to_pylist())
        )
        best_matches = {
            url: max(trie.matches(*url), default=None)
            for url in {*raw_urls, *normalised_urls}
        }
        match_arrays = [
            pa.array([best_matches[url] for url in urls], _ARROW_MATCH_TYPE)
            for urls in (raw_urls, normalised_urls)
        ]
        return pa.StructArray.from_arrays(match_arrays, ["written", "plain"])

    return find_longest_match
