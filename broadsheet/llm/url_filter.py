"""Allow and block lists for URLs, matched in a trie of host labels and path segments."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.documents import temp_column_names

VERDICTS = ("allow", "block")
# Limit the total length of the rules because the trie is broadcast.
MAX_RULE_CHARACTERS = 1 << 23

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True, slots=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in VERDICTS
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"Expected allow or block, a host and an absolute path: {self!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers longer rules, then longer hosts, then block rules."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == "block"


@dataclass(slots=True)
class RuleTrie:
    """A trie node keyed by host labels in reverse order, then by path segments.

    Segments keep their trailing slash to distinguish them from labels. A rule is stored at the
    node of its last complete segment, keyed by the remaining path suffix.
    """

    children: dict[str, "RuleTrie"] = field(default_factory=dict)
    rules: dict[str, UrlRule] = field(default_factory=dict)

    def add(self, rule: UrlRule) -> None:
        """Insert a rule into the trie rooted at this node."""
        *segments, suffix = rule.path.split("/")
        labels = reversed(rule.host.translate(_LOWER_CASE).split("."))
        node = self
        for key in (*labels, *(f"{segment}/" for segment in segments)):
            node = node.children.setdefault(key, RuleTrie())
        node.rules[suffix] = max(
            node.rules.get(suffix, rule), rule, key=UrlRule.precedence
        )

    def match(self, host: str, path: str) -> UrlRule | None:
        """Return the highest-precedence rule matching a lower-case host and a path, or None."""
        node, matches = self, []
        for label in reversed(host.split(".")):
            if (node := node.children.get(label)) is None:
                break
            matches += node._along(path)
        return max(matches, key=UrlRule.precedence, default=None)

    def _along(self, path: str) -> Iterator[UrlRule]:
        node = self
        for segment in path.split("/"):
            yield from (
                rule
                for suffix, rule in node.rules.items()
                if segment.startswith(suffix)
            )
            if (node := node.children.get(f"{segment}/")) is None:
                return


def apply_url_rules(
    pages: DataFrame, rules: Collection[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule` or null, and the `verdict`.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lower-cased, and includes any
    port or user info. The path follows, up to `?` or `#`. Both are empty if the URL is null or has
    no `://`. If no rule matches, the verdict is `default`. Rows are evaluated independently,
    without a shuffle, so duplicates are preserved. Existing columns with those four names are
    overwritten; all others are unchanged.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}.")
    if sum(len(str(rule)) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"Rules of over {MAX_RULE_CHARACTERS} characters can't be broadcast."
        )
    trie = RuleTrie()
    for rule in rules:
        trie.add(rule)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(cloudpickle.dumps(trie))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        match = cloudpickle.loads(broadcast_trie.value).match
        for hosts, paths in batches:
            matched_rules = list(map(match, hosts.to_pylist(), paths.to_pylist()))
            names = pa.array(
                [rule and str(rule) for rule in matched_rules], pa.string()
            )
            verdicts = pa.array(
                [rule and rule.verdict for rule in matched_rules], pa.string()
            )
            yield pa.StructArray.from_arrays(
                [names, verdicts.fill_null(default)], ["rule", "verdict"]
            )

    url = F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    (result_col,) = temp_column_names(pages, 1)
    return (
        pages.withColumns(
            {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
        )
        .withColumn(result_col, match_rules("host", "path"))
        .withColumns({name: F.col(result_col)[name] for name in ("rule", "verdict")})
        .drop(result_col)
    )
