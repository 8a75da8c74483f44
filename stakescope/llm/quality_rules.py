"""Rule-based text quality with a cascade that rejects early and cheaply.

A document goes at the first rule that rejects it, and a rule computes the
measures it needs only when its turn comes.  The order comes from a sample of
the table: there each rule's time is taken, with its measures and without what
any rule costs, and which documents it rejects.  The rule with the most
rejections per second goes first, then the best one for the documents that are
left, and so on.  The order changes only the cost: a document is kept if no rule
rejects it.

Everything is built from DataFrame functions, inside the row, so there is no
shuffle and no group that could be too large for a task.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm.storage import Workspace, table

#: Expected rows of the sample on which rules are timed; it is drawn from the whole table.
SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """A document is rejected where ``rejects`` is true; it may use the measures, ``words`` and ``body``."""

    name: str
    rejects: str


#: Documents that fail these are no candidates at all.
BASE_RULES = [
    Rule("few words", "n_words < 50"),
    Rule("repeated words", "100 * n_repeat_words > 50 * n_words"),
]
RULES = [
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated lines", "2 * n_dup_lines > n_lines"),
    Rule("word length", "word_chars < 3 * n_words or word_chars > 10 * n_words"),
    Rule("no short words", "20 * size(filter(words, w -> char_length(w) <= 3)) < n_words"),
    Rule("shouting", "2 * size(filter(words, w -> w = upper(w) and w <> lower(w))) > n_words"),
]


def _repeated_words() -> str:
    """How many words lie in a three-word window that the text has twice or more.

    Each window becomes one number: its hash in the high bits, its place in
    the low ones.  In sorted order equal windows are neighbours.
    """
    windows = "if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"
    window = "shiftrightunsigned({}, length(bin(size(words))))"
    places = (
        "transform(array(sort_array(transform(w, (h, i) -> shiftleft(h, length(bin(size(words)))) | cast(i as bigint)))), s -> "
        f"transform(filter(s, (x, j) -> (j > 0 and {window.format('x')} = {window.format('s[j - 1]')}) or "
        f"(j < size(s) - 1 and {window.format('x')} = {window.format('s[j + 1]')})), "
        f"x -> x - shiftleft({window.format('x')}, length(bin(size(words))))))[0]"
    )
    covered = f"size(array_distinct(flatten(transform({places}, p -> array(p, p + 1, p + 2)))))"
    # A one-element array binds what inner steps use more than once.
    return f"transform(array({windows}), w -> if(size(array_distinct(w)) = size(w), 0, {covered}))[0]"


_LINES = r"filter(split(body, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"
MEASURES = {
    "n_words": "size(words)",
    "word_chars": "char_length(array_join(words, ''))",
    "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
    "n_lines": f"size({_LINES})",
    "n_dup_lines": f"transform(array({_LINES}), l -> size(l) - size(array_distinct(l)))[0]",
    "n_repeat_words": _repeated_words(),
}


def _with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``body``, the text or an empty one, and its ``words``."""
    return docs.withColumn("body", F.coalesce(F.col("text"), F.lit(""))).withColumn(
        "words", F.array_remove(F.split("body", r"[\x20\x09-\x0D]+"), ""))


def _rejects(rule: Rule) -> Column:
    """The rule's condition with its measures written out, so that they are computed only where it is evaluated."""
    return F.expr(re.sub(r"\b(" + "|".join(MEASURES) + r")\b", lambda m: f"({MEASURES[m[1]]})", rule.rejects))


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by documents rejected per second among those that the rules before leave, as measured on a sample."""
    work = Workspace(docs.sparkSession, "quality-rules")
    sample = work.save(docs.select("text").sample(min(1.0, sample_rows / max(1, docs.count())), seed=0), "sample")
    rows = _with_words(sample.coalesce(1))  # one task, so that the time taken is the work done

    def seconds(condition: Column) -> float:
        took = []
        for _ in range(2):  # the first run also compiles
            began = time.perf_counter()
            rows.agg(F.count_if(condition)).first()
            took.append(time.perf_counter() - began)
        return min(took)

    common = seconds(F.size("words") < 0)
    cost = {rule: max(seconds(_rejects(rule)) - common, 1e-3) for rule in rules}
    # Which rules reject a document together: at most one row for each combination.
    names = [f"r{i}" for i in range(len(rules))]
    together = rows.select(*[_rejects(rule).alias(n) for rule, n in zip(rules, names)]).groupBy(*names).count().collect()
    work.drop(sample)
    ordered, open_ = [], dict(zip(rules, names))
    while open_:
        rate = lambda rule: sum(r["count"] for r in together if r[open_[rule]]) / cost[rule]
        best = max(open_, key=lambda rule: (rate(rule), -cost[rule]))
        together = [r for r in together if not r[open_[best]]]
        ordered.append(best)
        del open_[best]
    return ordered


def _verdict(conditions: list[Column]) -> Column:
    """False as soon as one of ``conditions`` is true; later ones aren't evaluated then."""
    first, *others = conditions
    cascade = F.when(first, F.lit(False))
    for condition in others:
        cascade = cascade.when(condition, F.lit(False))
    return cascade.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: list[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept.  A null or empty text has no words
    and fails the base rules; repeated rows are judged each for itself.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = _with_words(docs.select("doc_id", "text")).withColumns({m: F.expr(MEASURES[m]).cast("long") for m in measures})
    known = lambda rule: re.sub(r"\bn_lines\b", f"({MEASURES['n_lines']})", rule.rejects)
    base = [F.expr(rule.rejects) for rule in BASE_RULES]
    return measured.select(
        "doc_id", *measures, (base[0] | base[1]).alias("base_failed"),
        _verdict(base + [F.expr(known(rule)) for rule in order_rules(docs, rules, sample_rows)]).alias("kept"))


def keep_good(docs: DataFrame, rules: list[Rule] = BASE_RULES + RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that no rule rejects."""
    rows = _with_words(docs.select(F.struct("*").alias("row"), "text"))
    # A filter would be pushed below the words and split them again for every use; an exploded array isn't.
    kept = F.when(_verdict([_rejects(rule) for rule in order_rules(docs, rules, sample_rows)]), F.array("row"))
    return rows.select(F.explode(kept).alias("row")).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(table(spark, data_dir, "documents"))
