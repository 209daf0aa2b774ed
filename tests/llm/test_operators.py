"""Corpus operators against brute-force versions and exact round trips, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.llm import chat, decontaminate, language, neardup, packing, quality, sharding, substrings, token_counts, tokenfile
from airlake.llm.encoding import encoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, items string"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, odd and missing ones."""
    passage, base = words(70, 1), words(300, 2)
    texts = [None, "", " \n\t ", "one", "two words", "a b a b a b", "x\x00y <|endoftext|>   z", "\n\n", "Short text. " * 3]
    texts += [" ".join(base)] * 3
    for k in range(12):
        near = list(base)
        for at in random.Random(k).sample(range(300), k):
            near[at] = f"new{k}"
        texts.append(" ".join(near))
    texts += [" ".join(words(40, 10 + k) + passage + words(60, 40 + k)) for k in range(6)]
    texts.append(" ".join(words(9000, 99)) + "  \n " + " ".join(passage[:55]))
    return [(i * 3, t, None, None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, *columns) -> dict:
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_whole_texts(file):
    draw = random.Random(5)
    parts = ["a", "Word", "é", " ", "  ", "\n", "\t", "\xa0", "'s", "12", "!!", "<|endoftext|>", "Σ", "é", "\x00", "日本", "🙂", "İ"]
    own = encoder(tokenizer_path(file))
    for text in ("".join(draw.choices(parts, k=draw.randint(0, 20))) for _ in range(3000)):
        ids = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == np.array(ids, "<u4").tobytes(), repr(text)


def test_packing_covers_every_token_once(docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    out = packing.pack_documents(docs, path, 2, size=128).collect()
    ids = {d: encoder(path).encode(t or "") + b"\2\0\0\0" for d, t, *_ in rows}
    sequences = defaultdict(list)
    for r in sorted(out, key=lambda r: (r.doc_id, r.piece)):
        assert zlib.crc32(ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
    assert Counter({d: len(x) // 4 for d, x in ids.items()}) == sum((Counter({r.doc_id: r.length}) for r in out), Counter())
    for members in sequences.values():
        ends = np.cumsum([n for _, n in sorted(members)])
        assert [o for o, _ in sorted(members)] == [0, *ends[:-1]] and ends[-1] <= 128
    # No two pieces of more than half a sequence fit together.
    least = max(-(-sum(len(x) // 4 for x in ids.values()) // 128), sum(r.length > 64 for r in out))
    assert len(sequences) <= least + 1


@pytest.mark.parametrize(("low", "high", "most"), [(260, 420, 7000), (300, 600, 9200), (5, 60, 1590)])
def test_exchanges_need_fewer_sequences_than_best_fit(low, high, most):
    draw = random.Random(1)
    lengths = [draw.randint(low, high) for _ in range(20_000 if low > 5 else 50_000)]
    first = packing.best_fit(lengths, 1024)
    packed = packing.fewer_bins(first, lengths, 1024)
    assert sorted(i for b in packed for i in b) == list(range(len(lengths)))
    assert max(sum(lengths[i] for i in b) for b in packed) <= 1024
    assert len(packed) < min(len(first), most)


def test_each_exchange_fills_a_fuller_sequence():
    lengths = [60, 40, 50, 50, 30, 70, 20, 80]
    bins = [[i] for i in range(8)]
    packed = packing.fewer_bins(bins, lengths, 100)
    assert len(packed) == 4 and sorted(i for b in packed for i in b) == list(range(8))


def test_smallest_largest_run():
    for seed in range(30):
        draw = random.Random(seed)
        sizes, shards = [draw.randint(1, 30) for _ in range(draw.randint(1, 9))], draw.randint(1, 4)
        best = {0: {0: 0}}  # by shards used: end -> smallest largest run
        for k in range(shards):
            best[k + 1] = {
                e: min(max(v, sum(sizes[s:e])) for s, v in best[k].items() if s <= e) for e in range(len(sizes) + 1)
            }
        cuts = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts)
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best[shards][len(sizes)]


def test_shards_keep_equal_texts_together(docs, rows):
    out, texts = sharding.shard_documents(docs, 4).collect(), {d: t or "" for d, t, *_ in rows}
    slots, places = defaultdict(list), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        places[texts[r.doc_id]].add(r.shard)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 8, zlib.crc32(texts[r.doc_id].encode()))
    assert len(out) == len(rows) and all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_counts(docs, rows):
    found = by_id(quality.measure(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for doc, text, *_ in rows:
        text = text or ""
        w = WORD.findall(text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
        assert found[doc] == expected, doc


def test_rule_order_never_changes_the_verdict(docs):
    rules = {"short": F.col("n_words") < 50, "missing": F.col("text").isNull(), "unknown": F.lit(None).cast("boolean")}
    judged = quality.judge(docs, rules).select("rejected_by", (rules["short"] | F.coalesce(rules["missing"], F.lit(False))).alias("bad"))
    assert all((r.rejected_by is not None) == r.bad for r in judged.collect())


def test_abuse_is_learned_for_each_language(spark):
    # Made-up languages; toxic texts repeat words that begin with a made-up term of abuse.
    draw, texts = random.Random(6), []
    for i in range(400):
        lang, abuse = ("xx", "Grôlp") if i % 2 else ("yy", "vexxar")
        said = ["".join(draw.choices("aeioutn", k=6)) for _ in range(60)]
        toxic = i % 8 < 2
        for at in draw.sample(range(60), 4 if toxic else i % 16 == 4):
            said[at] = abuse + said[at][:3]
        texts.append((i, " ".join(said), lang, int(toxic)))
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")
    held = language.held_out(F.col("doc_id"))
    abuse = quality.learn_abuse(table.drop("toxic"), table.where(~held).select("doc_id", "toxic"))
    assert {k: [x[:5] for x in v] for k, v in abuse.items()} == {"xx": ["grôlp"], "yy": ["vexxa"]}
    rules = quality.default_rules() | {"abuse": quality.abuse_rule(abuse)}
    for new in (table.where(held), table.where(held).withColumn("lang", F.lit(None).cast("string"))):
        found = quality.judge(new, rules).collect()
        assert len(found) > 40 and all((r.rejected_by == "abuse") == (r.toxic == 1) for r in found)
    assert quality.learn_abuse(table.drop("toxic"), table.select("doc_id", "toxic").limit(0)) == {}


def test_chat_round_trip(spark):
    # Made-up turns: shared beginnings, control strings, and missing values.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a"), (2, 0, "user", "hi"), (2, 1, "assistant", "b\n"), (2, 2, "user", None)]
    turns += [(3, 0, "user", "hi"), (3, 1, "assistant", "a"), (3, 2, None, "<|end|>\n<\\|turn|>"), (4, 0, "as\\n\n", "</s>[INST] [\\/INST]")]
    turns += [(5, 0, "user", "hi"), (5, 1, "assistant", "a"), (None, 0, "user", "lost")]
    path = tokenizer_path("byte_bpe_50k.json")
    stream, paths = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path)
    back = {r.conv_id: r for r in chat.read_conversations(stream, paths, path).collect()}
    for conv in range(1, 6):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in back[conv].turns] == own
        assert back[conv].loss_text == "".join(t for r, t in own if r == "assistant")
    segments = stream.orderBy("start").collect()
    # Depth first: 3 goes on where 1 ends, 2 branches off earlier, 5 adds nothing.
    assert [s.conv_id for s in segments] == [1, 3, 2, 4]
    assert [s.start for s in segments] == [0, *np.cumsum([len(s.ids) for s in segments])[:-1]]
    assert all(s.position == sum(a.end - a.start for a in s.attends) for s in segments)


def test_token_blocks_round_trip():
    draw = np.random.default_rng(3)
    for high in (1, 2, 50_000, 2**32 - 1):
        for n in (1, 255, 256, 1000):
            ids = draw.integers(0, high, n, dtype=np.uint32)
            ids[draw.integers(0, n, 3)] = high
            payload, starts = tokenfile.encode_blocks(ids)
            assert (tokenfile.decode_blocks(payload, starts)[:n] == ids).all()
            assert (tokenfile.decode_blocks(payload, starts[-1:])[: n - 256 * (len(starts) - 1)] == ids[256 * (len(starts) - 1) :]).all()


def test_token_file_round_trip(spark, docs, rows, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    tokenfile.write_tokens(docs, str(tmp_path / "tokens"), path, 2)
    back, at = by_id(tokenfile.read_tokens(spark, str(tmp_path / "tokens")), "start", "n_tokens", "ids"), 0
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = encoder(path).encode(text or "") + b"\2\0\0\0"
        assert back[doc] == (at, len(ids) // 4, ids)
        at += len(ids) // 4


def test_tokens_of_sections_add_up(docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    for rule in token_counts.RULES:
        found = Counter()
        for r in token_counts.count_tokens(docs, path, {"text": F.col("text"), "source": F.col("source")}, rule).collect():
            found[r.doc_id] += r.n_tokens
        for doc, text, *_ in rows:
            assert found[doc] == len(encoder(path).tokenizer.encode((text or "") + "\n", add_special_tokens=False).ids)


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_sections_equal_a_walk_over_the_tokens(docs, rows, rule):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = encoder(path).tokenizer
    expected: Counter = Counter()
    for doc, text, *_ in rows:
        raw, at = (text or "").encode(), 0
        # Each letter of a byte-level token stands for one byte.
        for token in plain.encode(text or "", add_special_tokens=False).tokens:
            lines = [raw[:i].count(b"\n") for i in range(at, at + len(token))]
            at += len(token)
            expected[doc, lines[-1] if rule == "last" else lines[0] if rule == "first" else max(sorted(set(lines)), key=lines.count)] += 1
        assert at == len(raw)
    got = token_counts.count_tokens(docs, path, rule=rule).collect()
    assert len(got) == sum((t or "").count("\n") + 1 for _, t, *_ in rows)
    assert {(r.doc_id, r.section): r.n_tokens for r in got if r.n_tokens} == dict(expected)


def test_crossing_token_goes_by_the_rule():
    lengths, borders = np.array([2, 5, 1]), np.array([0, 3, 8])
    assert [token_counts.attribute(lengths, borders, r).tolist() for r in token_counts.RULES] == [[2, 1], [1, 2], [1, 2]]


def test_repeated_passages(docs, rows):
    seen, expected = set(), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = WORD.findall(text or "")
        windows = [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
        cut = {i + k for i, x in enumerate(windows) if x in seen for k in range(50)}
        seen.update(windows)
        kept = [x for i, x in enumerate(w) if i not in cut]
        expected[doc] = len(w), len(cut), hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert by_id(substrings.remove_repeats(docs), "n_words", "n_removed", "kept_sha256") == expected


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, n, percent):
    sets = {}
    for doc, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        k = min(n, len(w))
        sets[doc] = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    expected = {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert by_id(neardup.near_duplicates(docs, n, percent), "n_shingles", "component_id", "kept") == expected


PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return PLAIN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def leaks_by_hand(texts: list[str | None], items: list[tuple]) -> list[tuple[int, list[str]]]:
    windows = defaultdict(set)
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    lengths, out = {len(w) for w in windows}, []
    for text in texts:
        w, hit, found = plain_words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(x) for x in windows[tuple(w[i : i + n])] if x is not None}
        out.append((len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("at_once", [decontaminate.HASHES_AT_ONCE, 5])
def test_benchmark_passages(spark, docs, rows, monkeypatch, at_once):
    monkeypatch.setattr(decontaminate, "HASHES_AT_ONCE", at_once)
    passage = words(70, 1)
    items = [(7, " ".join(passage[5:30]).upper()), (10, "Two, WORDS!"), (11, None), (12, "..."), (None, "one"), (7, "two words")]
    items += [(20, " ".join(passage[20:34])), (21, "-".join(passage[22:33]))]
    # Copies of some texts without an id, and under one that others have.
    again = [(i, t, None, None, None) for i in (None, 3) for _, t, *_ in rows[-4:]]
    more = docs.unionByName(spark.createDataFrame(again, SCHEMA))
    found = decontaminate.find_leaks(more, spark.createDataFrame(items, "item_id long, text string")).collect()
    every = [*rows, *again]
    expected = zip(every, leaks_by_hand([r[1] for r in every], items))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found) == Counter(
        (r[0], len(plain_words(r[1])), n, tuple(ids), n > 0) for r, (n, ids) in expected
    )
    none = decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("contaminated").count() == 0 and none.count() == len(rows)


def test_a_benchmark_of_many_windows(spark):
    # Made-up items with more than 50,000 windows together.
    items = [(k, " ".join(f"w{k}x{i}" for i in range(600))) for k in range(90)]
    docs = [(k, f"some words before w{k}x3 " + " ".join(f"w{k}x{i}" for i in range(4, 4 + k % 20))) for k in range(90)]
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()} == dict(enumerate(leaks_by_hand([t for _, t in docs], items)))


@pytest.mark.parametrize("shared", [None, 5])
def test_texts_under_one_id_are_told_apart(spark, shared):
    passage, copy = " ".join(words(60, 1)), " ".join(words(80, 2))
    texts = [(shared, f"a b {passage}"), (shared, f"{passage} c"), (shared, copy), (shared, copy), (1, "short")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    cut = substrings.remove_repeats(table).collect()
    # One of the two texts keeps the passage, and one of the copies stays whole.
    assert Counter(r.n_removed for r in cut) == {0: 3, 60: 1, 80: 1}
    assert Counter(r.doc_id for r in cut) == {shared: 4, 1: 1}
    groups = neardup.near_duplicates(table).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in groups) == {(shared, shared, True): 2, (shared, shared, False): 2, (1, 1, True): 1}


def test_language_on_held_out_texts(spark):
    # Made-up languages with letters of their own frequency.
    draw = random.Random(4)
    say = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))
    texts = [(i, say("aaeiotn") if i % 2 else say("uuokzjy"), "xx" if i % 2 else "yy") for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    held = language.held_out(F.col("doc_id"))
    network = language.fit(table.where(~held))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None), (902, "", None), (903, "½ 10² Ⅷ", None)], table.schema)
    found = {r.doc_id: r for r in language.identify(table.where(held).union(odd), network).collect()}
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (900, 901, 902, 903))
    right = [found[i].lang_pred == lang for i, _, lang in texts if i in found]
    assert len(right) > 20 and np.mean(right) > 0.95
    assert language.fit(table.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}


def test_fast_states_equal_the_traced_ones():
    draw = np.random.default_rng(2)
    way = language.Direction(draw.normal(size=(256, 24)).astype(np.float32), draw.normal(size=(8, 24)).astype(np.float32))
    x = draw.integers(0, 256, (30, 7)).astype(np.uint8)
    assert np.allclose(way.states(x), way.read(x), atol=1e-5)


def test_gradient_follows_small_changes():
    draw = np.random.default_rng(5)
    way = language.Direction(draw.normal(size=(256, 12)).astype(np.float32), draw.normal(size=(4, 12)).astype(np.float32))
    x, above = draw.integers(0, 5, (6, 3)).astype(np.uint8), draw.normal(size=(6, 3, 4)).astype(np.float32)
    trace: list = []
    way.read(x, trace)
    for weights, slope in zip((way.table, way.state), way.gradient(x, trace, above)):
        for at in [(0, 1), (1, 6), (2, 11), (3, 4)]:
            kept, sums = weights[at], []
            for step in (1e-2, -1e-2):
                weights[at] = kept + step
                sums.append(float((way.read(x).astype(np.float64) * above).sum()))
            weights[at] = kept
            assert slope[at] == pytest.approx((sums[0] - sums[1]) / 2e-2, abs=2e-2)


def test_empty_tables(spark, docs, tmp_path):
    path, none = tokenizer_path("byte_bpe_50k.json"), docs.limit(0)
    tokenfile.write_tokens(none, str(tmp_path / "none"), path, 2)
    results = [
        packing.pack_documents(none, path),
        sharding.shard_documents(none),
        quality.judge(none, quality.default_rules()),
        tokenfile.read_tokens(spark, str(tmp_path / "none")),
        token_counts.count_tokens(none, path),
        substrings.remove_repeats(none),
        neardup.near_duplicates(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
