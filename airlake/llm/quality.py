"""Quality rules for documents, ordered so that cheap rules that reject much come first."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, functions as F

from airlake.llm.spans import covered_length
from airlake.llm.storage import saved

_SPACE = "\t\n\x0b\x0c\r "
_SYMBOLS = "#*$%&|<>"
# Documents on which the rules are timed before they are put in order.
SAMPLE = 2000
# Words of abuse; a document with several of them is rejected.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]

# Letters of the word beginnings that abuse is learned by, and how often a text must hold them to count.
SHORTEST, LONGEST, OFTEN = 4, 8, 3
# About how many labelled documents per language and label, at most, abuse is learned from.
PER_LABEL = 2000
# A beginning is abusive if this many toxic texts repeat it, and toxic texts so many times as often as others.
LEAST_TEXTS, LEAST_RATIO = 3, 30
_LETTER = r"\p{L}\p{M}"


def _without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules judge by; a null text counts as empty.

    ``n_words`` and ``word_chars`` (words are what ASCII white space parts), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and
    ``n_repeat_words`` (in three-word windows that the text holds more than once).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _SPACE, " " * len(_SPACE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, _SPACE) != "")
    docs = docs.withColumns({"_text": text, "_words": words, "_lines": lines})
    # Windows by hash; only a text that repeats one has them sorted with their places.
    hashes = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    docs = docs.withColumn("_windows", hashes)
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_placed", F.when(repeats, placed).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>")))

    def found_again(x: Column, i: Column) -> Column:
        before, after = (F.get("_placed", i + k)["hash"] for k in (-1, 1))
        return before.eqNullSafe(x["hash"]) | after.eqNullSafe(x["hash"])

    spans = F.transform(F.filter("_placed", found_again), lambda x: F.struct(x["at"].alias("start"), (x["at"] + 3).alias("end")))
    return docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(_without(F.col("_text"), _SPACE)).cast("long"),
            "n_symbols": (F.length("_text") - F.length(_without(F.col("_text"), _SYMBOLS))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": covered_length(spans),
        }
    ).drop("_text", "_words", "_lines", "_windows", "_placed")


def default_rules() -> dict[str, Column]:
    """What makes a measured document unfit, by name."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(text) - F.length(_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = F.length(text) - F.length(_without(text, "0123456789"))
    return {
        "short": F.col("n_words") < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "duplicate_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "long_words": F.col("word_chars") > 15 * F.col("n_words"),
        "capitals": 2 * capitals > F.col("word_chars"),
        "digits": 2 * digits > F.col("word_chars"),
        "insults": F.regexp_count(text, F.lit(rf"(?i)\b({'|'.join(INSULTS)})\b")) >= 2,
    }


def learn_abuse(docs: DataFrame, labels: DataFrame) -> dict[str | None, list[str]]:
    """Beginnings of words that toxic texts of a language repeat and others hardly do, by language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    Beginnings also find inflected and compound words. Equal texts count once. Of beginnings
    that contain each other, the one in most toxic texts stays, and of those the longest.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    labelled = docs.select("doc_id", "lang").join(labels, "doc_id")
    sizes = labelled.groupBy(F.col("lang").alias("_lang"), F.col("toxic").alias("_toxic")).agg(F.count("*").alias("_n"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("toxic") == F.col("_toxic"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("_n") < PER_LABEL * 1_000_000
    chosen = labelled.join(F.broadcast(sizes), same & drawn).select("doc_id", "toxic")
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")

    words = F.filter(F.split(F.lower("text"), f"[^{_LETTER}]+"), lambda w: F.length(w) >= SHORTEST)
    cuts = [F.filter(F.transform("_words", lambda w: F.substring(w, 1, n)), lambda w: F.length(w) == n) for n in range(SHORTEST, LONGEST + 1)]
    texts = texts.withColumn("_words", words).withColumn("_starts", F.array_sort(F.concat(*cuts)))
    often = F.filter("_starts", lambda x, i: x == F.get("_starts", i + OFTEN - 1))
    texts = texts.select("lang", "toxic", F.xxhash64("text").alias("_text"), F.array_distinct(often).alias("starts"))
    texts = saved(texts.dropDuplicates(["lang", "toxic", "_text"]))

    toxic, clean = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    totals = {r["lang"]: (r["toxic"], r["clean"]) for r in texts.groupBy("lang").agg(toxic.alias("toxic"), clean.alias("clean")).collect()}
    counts = texts.select("lang", "toxic", F.explode("starts").alias("start")).groupBy("lang", "start")
    counts = counts.agg(toxic.alias("toxic"), clean.alias("clean")).where(F.col("toxic") >= LEAST_TEXTS)
    counts = counts.where(F.col("toxic") > F.col("clean")).orderBy(F.desc("toxic"), F.desc(F.length("start")), "start")
    found: dict[str | None, list[str]] = {}
    for r in counts.collect():
        bad, good = totals[r["lang"]]
        own = found.setdefault(r["lang"], [])
        if r["toxic"] / bad >= LEAST_RATIO * (r["clean"] + 1) / (good + 2):
            if not any(r["start"].startswith(x) or x.startswith(r["start"]) for x in own):
                own.append(r["start"])
    return {lang: starts for lang, starts in found.items() if starts}


def abuse_rule(abuse: dict[str | None, list[str]]) -> Column:
    """Whether a text repeats what ``learn_abuse`` found for its language, or for any if it has none."""
    text = F.lower(F.coalesce("text", F.lit("")))
    rule = F.lit(False)
    for lang, starts in abuse.items():
        own = F.col("lang").isNull() | F.col("lang").eqNullSafe(F.lit(lang))
        rule |= own & (F.regexp_count(text, F.lit(f"(?<![{_LETTER}])(?:{'|'.join(starts)})")) >= OFTEN)
    return rule


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by documents rejected per second, most first, as measured on ``sample``."""

    def run(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, hits

    run(F.lit(False))
    idle = min(run(F.lit(False))[0] for _ in range(2))
    measured = {name: run(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -measured[name][1] / max(measured[name][0] - idle, 1e-3))


def judge(docs: DataFrame, rules: dict[str, Column], sample: int = SAMPLE) -> DataFrame:
    """Measure the documents and add ``rejected_by``: the first rule that rejects one, null if none does.

    Rules run in the order of ``order_rules`` over about ``sample`` documents, and a rejected
    document skips the rest. The order changes the time and which rule is named, never
    whether a document is rejected. A rule that gives null does not reject.
    """
    few = saved(measure(docs.sample(min(1.0, sample / max(docs.count(), 1)), seed=7)))
    verdict = F.lit(None).cast("string")
    for name in reversed(order_rules(few, rules)):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return measure(docs).withColumn("rejected_by", verdict)
