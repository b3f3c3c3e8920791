"""Quality rules: fixed limits, then a decision list that is learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.columns import SPACES, bind, count_chars, words_of
from lastmile.llm.stored import stored

#: What a rule may test; each is a share or a mean, so that long and short texts compare.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "stress_share": "n_stress / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
THRESHOLDS = 24


@dataclass(frozen=True)
class Test:
    """``feature`` above ``limit``, or at most that."""

    feature: str
    limit: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Test, ...]


def _repeated(words: Column) -> Column:
    """Words that stand in a run of three words found twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def places(runs: Column) -> Column:
        same = lambda i, j: F.get(runs, i)["run"] == F.get(runs, j)["run"]
        again = F.filter(
            F.sequence(F.lit(0), F.size(runs) - 1), lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))
        )
        starts = F.transform(again, lambda i: F.get(runs, i)["at"])
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))))

    def count(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)))

        def among(run: Column) -> Column:
            placed = F.transform(run, lambda r, i: F.struct(r.alias("run"), i.alias("at")))
            return F.when(F.size(F.array_distinct(run)) == F.size(run), 0).otherwise(bind(F.sort_array(placed), places))

        return F.when(F.size(h) < 4, 0).otherwise(bind(runs, among))

    return bind(hashes, count)


def text_statistics(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, columns ``keep``, counts over the whole text), one row per document; a null text counts as empty.

    Words stand between ASCII white space.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in runs of
    three that occur twice or more.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = bind(words_of(text), lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("repeated")))
    counted = documents.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        *keep,
        words.alias("words"),
        F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
        count_chars(text, r"[#*$%&|<>]").alias("n_symbols"),
        count_chars(text, r"\p{Lu}").alias("n_upper"),
        count_chars(text, r"[!?]").alias("n_stress"),
        count_chars(text, r"[0-9]").alias("n_digits"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
    )
    counts = {
        "n_words": F.col("words.n"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("lines.n") - F.col("lines.distinct"),
        "n_repeat_words": F.col("words.repeated"),
        "n_upper": F.col("n_upper"),
        "n_stress": F.col("n_stress"),
        "n_digits": F.col("n_digits"),
        "n_lines": F.col("lines.n"),
    }
    return counted.select("doc_id", *keep, *[value.cast("long").alias(name) for name, value in counts.items()])


def _all(rule: Sequence[Test]) -> Column:
    return reduce(and_, [t.column() for t in rule], F.lit(True))


def learn_rules(
    labelled: DataFrame, max_rows: int = 50_000, max_rules: int = 12, max_tests: int = 3, min_precision: float = 0.9, min_covered: int = 5
) -> list[Rule]:
    """Rules that pick out rows of label 0, in order, by sequential covering.

    ``labelled`` has the columns of ``FEATURES``, ``quality`` (0 or 1) and
    ``doc_id``; about ``max_rows`` of its rows are used, picked by a hash of the
    id.  Each rule grows on two thirds of the rows not covered yet, by the test
    of highest information gain, and is pruned on the last third to the prefix
    of highest precision.  Learning ends when a rule is right less often than
    ``min_precision`` there.  Every step is one grouped count of a small table.
    """
    names = list(FEATURES)
    rows = labelled.where(F.col("quality").isin(0, 1))
    share = max(1, -(-rows.count() // max_rows))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    rows = stored(rows.select("quality", *names, (F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)) == 0).alias("held")))
    cuts = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    bad_and_all = [F.percentile_approx(F.when(c, F.col(n)), cuts, 10_000) for n in names for c in (F.col("quality") == 0, F.lit(True))]
    found = rows.agg(*bad_and_all).first()
    limits = [sorted({*(found[2 * i] or []), *(found[2 * i + 1] or [])}) for i in range(len(names))]
    if not all(limits):
        return []
    below = [_count_below(F.col(n), ls) for n, ls in zip(names, limits, strict=True)]
    rules: list[Rule] = []
    while len(rules) < max_rules:
        free = rows.where(~reduce(or_, [_all(r) for r in rules], F.lit(False)))
        rule = _grow(free.where("not held"), names, limits, below, max_tests)
        if not rule:
            break
        prefixes = [F.struct(F.count_if(_all(rule[:i]) & (F.col("quality") == 0)), F.count_if(_all(rule[:i]))) for i in range(1, len(rule) + 1)]
        scores = [(bad / covered if covered else 0.0, -i, covered) for i, (bad, covered) in enumerate(free.where("held").agg(*prefixes).first())]
        precision, prefix, covered = max(scores)
        if precision < min_precision or covered < min_covered:
            break
        rules.append(rule[: 1 - prefix])
    return rules


def _count_below(value: Column, limits: Sequence[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit < value))


def _grow(rows: DataFrame, names: list[str], limits: list[list[float]], below: list[Column], max_tests: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_tests:
        counts = rows.where(_all(rule)).select("quality", F.posexplode(F.array(*below)).alias("feature", "bin"))
        table = counts.groupBy("feature", "bin").agg(F.count_if(F.col("quality") == 0), F.count("*")).collect()
        bad, total = (sum(r[i] for r in table if r.feature == 0) for i in (2, 3))
        if not bad or bad == total:
            break
        gains = []
        for f, name in enumerate(names):
            for i, limit in enumerate(limits[f]):
                over = [sum(r[k] for r in table if r.feature == f and r.bin > i) for k in (2, 3)]
                for above, (hit, covered) in ((True, over), (False, (bad - over[0], total - over[1]))):
                    if hit:
                        gains.append((hit * (log2(hit / covered) - log2(bad / total)), Test(name, limit, above)))
        gain, test = max(gains, key=lambda g: g[0])
        if gain <= 1e-9:
            break
        rule += (test,)
    return rule


def verdict(rules: Sequence[Rule]) -> Column:
    """The decision list as one conditional expression: false for the first rule that fits, else true."""
    if not rules:
        return F.lit(True)
    listed = F.when(_all(rules[0]), False)
    for rule in rules[1:]:
        listed = listed.when(_all(rule), False)
    return listed.otherwise(True)


def judge_quality(documents: DataFrame, labels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Which documents are good enough to keep.

    A document fails outright with fewer than 50 words, or with more than half
    of them in repeated runs of three; the decision list learnt from ``labels``
    (doc_id, quality) judges the rest.  Without usable labels only the fixed
    limits count.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept) and the columns ``keep``, one row per
    input row.
    """
    statistics = stored(text_statistics(documents, keep))
    with_features = statistics.select("*", *[F.expr(value).alias(name) for name, value in FEATURES.items()])
    marked = labels.select("doc_id", "quality").where("quality is not null").distinct()
    rules = learn_rules(with_features.join(marked, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return with_features.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"), *keep
    )
