"""Credentials in text, found by linking their parts. Built-in functions only.

A login is an identifier, a secret and an endpoint. Some parts give themselves away by their form.
A user name, a short password or a host does not, and is reported only if an interval join finds
a part that completes it nearby in the same scope: a paragraph or a section of a settings file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from tickerloom.llm.slabs import temp_column_name
from tickerloom.llm.spans import LABELLED_SPANS, replace_spans
from tickerloom.sources.scratch import materialize

MAX_LINK_DISTANCE = 200

_IDENTIFIER = "identifier"
_SECRET = "secret"
_ENDPOINT = "endpoint"
_BREAK = "break"


class _ScanRule(NamedTuple):
    """Leftmost matches of ``pattern``, of which those count in which ``check`` is found."""

    kind: str
    role: str
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_BASE64_CHAR = r"[A-Za-z0-9+/]"

# Parts that are reported wherever they stand.
_STRONG_RULES = (
    _ScanRule(
        "assign",
        _SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        check=rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{8}}",
    ),
    _ScanRule("access", _IDENTIFIER, r"AKIA[A-Z0-9]{12,}"),
    _ScanRule("hex", _SECRET, r"[0-9a-f]{32,}"),
)
# A name and password within an address: the one part that the endpoint around it completes.
_URL_CREDENTIALS_RULE = _ScanRule(
    "linked_login", _SECRET, r"""(?<=://)[^\s"'/:@]*+:[^\s"'/@<\[{$*][^\s"'/@]*+(?=@)"""
)
# Parts that are reported only when they are linked.
_WEAK_RULES = (
    _ScanRule(
        "linked_user",
        _IDENTIFIER,
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:client|key|account)_?id){_ASSIGNMENT_PATTERN}"
        r"[A-Za-z0-9_.@-]{3,}",
    ),
    _ScanRule(
        "linked_password",
        _SECRET,
        rf"(?i:pass(?:word|wd|phrase)|(?<![a-z])(?:pass|pwd)|(?:secret|access)_?key){_ASSIGNMENT_PATTERN}"
        r"""[^\s"',;<\[{$*][^\s"',;]{3,}""",
    ),
    _ScanRule(
        "linked_key",
        _SECRET,
        rf"(?<!{_BASE64_CHAR}){_BASE64_CHAR}{{40}}(?!{_BASE64_CHAR})",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    _ScanRule(
        "linked_endpoint",
        _ENDPOINT,
        r"""(?<![A-Za-z])(?i:[a-z]{2,12}://[^\s"'<>,;]+"""
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[a-z0-9][a-z0-9.:/_-]{{2,}})",
    ),
    _URL_CREDENTIALS_RULE,
)
# A blank line, or the heading of a section, begins a new scope.
_SCOPE_BREAK_RULE = _ScanRule(
    "scope", _BREAK, r"\n[ \t\r]*+(?:\n|\[[A-Za-z0-9 _.-]++\](?=[ \t\r]*+\n))"
)

_RULES = (*_STRONG_RULES, *_WEAK_RULES, _SCOPE_BREAK_RULE)

STRONG_KINDS = tuple(part.kind for part in _STRONG_RULES)


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add the ``spans`` of credentials in each text, ordered by start and ties by kind.

    The ``STRONG_KINDS`` are always reported. A weak secret is reported if an identifier or an
    endpoint lies within ``reach`` characters in its scope, and these are if a secret does. A weak
    part inside a strong one is not reported again. Only texts that hold a possible secret or a
    strong part are shuffled, each under a key of its own.

    Null and empty texts have no spans; long ones are read whole and joined in stretches of
    ``reach``. Repeated rows are each searched, no rows give no rows, and a column named ``spans``
    is replaced.
    """
    docs, row = docs.drop("spans"), temp_column_name()
    suspect = coalesce(_may_contain_secret(col("text")), lit(False))
    suspects = materialize(
        docs.filter(suspect).withColumn(row, monotonically_increasing_id())
    )

    parts = materialize(_locate_matches(suspects.select(col(row).alias("row"), "text")))
    reported = parts.filter("strong").unionByName(_link_weak_matches(parts, reach))
    in_order = sort_array(collect_list(struct("start", "part", "end")))
    spans = reported.groupBy(col("row").alias(row)).agg(
        transform(in_order, _to_labelled_span).alias("spans")
    )
    no_spans = array().cast(LABELLED_SPANS)
    searched = suspects.join(spans, row, "left").withColumn(
        "spans", coalesce("spans", no_spans)
    )
    return docs.filter(~suspect).withColumn("spans", no_spans).union(searched.drop(row))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """The same rows and columns, with ``mask`` in place of all that ``find_secrets`` reports."""
    found = find_secrets(docs.select(struct("*").alias("source_row"), "text"), reach)
    masked = replace_spans(col("text"), col("spans"), mask)
    return found.select(
        col("source_row").withField("text", masked).alias("row")
    ).select("row.*")


def _may_contain_secret(text: Column) -> Column:
    """Whether a text has a strong part or a possible secret, without which nothing is reported.

    Each of them needs an assignment or a long run, which are far quicker to look for.
    """
    telling = [
        part.pattern for part in _RULES if part in _STRONG_RULES or part.role == _SECRET
    ]
    has_mark = text.contains("=") | text.contains(":") | text.contains("AKIA")
    has_long_run = text.rlike(
        rf"\A(?:{_BASE64_CHAR}{{0,31}}+[^{_BASE64_CHAR}]++)*+{_BASE64_CHAR}{{32}}"
    )
    return (has_mark | has_long_run) & text.rlike("|".join(telling))


def _get_rule_attribute(attribute: str, part: Column) -> Column:
    return lit([getattr(each, attribute) for each in _RULES])[part]


def _to_labelled_span(span: Column) -> Column:
    kind = _get_rule_attribute("kind", span["part"])
    return struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _extract_matches(part: _ScanRule) -> Column:
    """For each match its length, whether it counts, and the length of the text skipped before."""
    found = regexp_extract_all("text", lit(part.pattern), 0)
    return zip_with(
        found,
        split("text", part.pattern),
        lambda match, skipped: struct(
            length(match).alias("length"),
            match.rlike(part.check).alias("counts"),
            length(skipped).alias("skipped"),
        ),
    )


def _locate_matches(texts: DataFrame) -> DataFrame:
    """Every part with its bounds, its role and the number of its scope."""
    matches = (
        texts.select(
            "row",
            posexplode(array(*map(_extract_matches, _RULES))).alias("part", "all"),
        )
        .select("row", "part", posexplode("all").alias("place", "match"))
        .select("row", "part", "place", "match.*")
        .filter(col("length").isNotNull())
        .repartition("row")
    )
    same_part = Window.partitionBy("row", "part").orderBy("place")
    same_text = Window.partitionBy("row").orderBy("start")
    return (
        matches.withColumn("end", F.sum(col("skipped") + col("length")).over(same_part))
        .filter("counts")
        .withColumn("start", col("end") - col("length"))
        .withColumn("role", _get_rule_attribute("role", col("part")))
        .withColumn("scope", count_if(col("role") == _BREAK).over(same_text))
        .filter(col("role") != _BREAK)
        .withColumn("strong", col("part") < len(_STRONG_RULES))
        .select("row", "scope", "part", "role", "strong", "start", "end")
    )


def _link_weak_matches(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that another completes and that no strong part covers.

    Parts are repeated for each stretch of text that they reach, which makes the interval join an
    equi-join whose groups the length of a stretch bounds.
    """

    def by_stretch(some: DataFrame, margin: int) -> DataFrame:
        first = col("start") - margin
        last = col("end") + margin
        stretches = sequence(*(floor(at / max(reach, 1)) for at in (first, last)))
        return some.select(
            "row", "scope", explode(stretches).alias("stretch"), struct("*").alias("it")
        )

    candidates = by_stretch(parts.filter(~col("strong")), reach).withColumnRenamed(
        "it", "weak"
    )
    neighbours = by_stretch(parts, 0).withColumnRenamed("it", "other")
    weak, other = col("weak"), col("other")
    distance = greatest(other["start"] - weak["end"], weak["start"] - other["end"])
    may_overlap = lit(_RULES.index(_URL_CREDENTIALS_RULE)).isin(
        weak["part"], other["part"]
    )
    complementary = (weak["role"] == _SECRET) != (other["role"] == _SECRET)
    completes = complementary & ((distance >= 0) | may_overlap)
    covers = (
        other["strong"]
        & (other["start"] <= weak["start"])
        & (other["end"] >= weak["end"])
    )
    return (
        candidates.join(neighbours, ["row", "scope", "stretch"])
        .filter(distance <= reach)
        .groupBy("weak")
        .agg((bool_or(completes) & ~bool_or(covers)).alias("linked"))
        .filter("linked")
        .select("weak.*")
    )
