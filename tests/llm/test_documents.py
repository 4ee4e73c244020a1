"""Operators on documents against plain Python over small made-up texts."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import decontamination, exact_dedup, mixing, near_duplicates, quality, repeated_passages, toxicity
from tests.helpers import duckdb_rows, rows_of

LAYOUT = "doc_id long, text string, source string, node string, part long"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Random words, with copies, edited copies, shared passages, and texts that are null, empty or odd."""
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))
    texts = [some(rng.randrange(1, 120)) for _ in range(60)]
    passage = some(20)
    for text in texts[:25]:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "edited"
        texts += [text, " ".join(edited), f"{some(8)} {passage}\n{text.upper()}"]
    return [*texts, None, None, "", " \t\n", "one", "One", "two words", "é\x85ü \x1f \x0bx", "long " * 3000, "x" * 5000, texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, None if i % 5 == 0 else f"s{i % 3}", "clash", i) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, LAYOUT).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], LAYOUT)


def test_exact_copies_match_sql(spark, odd_dir):
    _, expected = duckdb_rows(odd_dir, exact_dedup.DOCUMENT_COPIES_SQL)
    assert rows_of(exact_dedup.document_copies(spark, odd_dir)) == expected


def test_index_remembers_earlier_batches(spark, docs, texts, none):
    index = exact_dedup.new_index(spark)
    first, second = docs.where("doc_id < 200"), docs.where("doc_id >= 200")
    kept = [row.doc_id for batch in (first, second, second, none) for row in exact_dedup.unique_documents(batch, index).collect()]
    seen = {(texts[i] or "") for i in kept}
    assert seen == {text or "" for text in texts.values()}
    assert len(set(kept)) == len(seen) == spark.table(index).count()
    assert exact_dedup.unique_documents(docs.union(docs)).columns == docs.columns
    assert exact_dedup.unique_documents(docs.union(docs)).count() == len(seen)


def components_by_hand(texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    lowest = {i: i for i in sets}
    for _ in sets:
        before = dict(lowest)
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= percent * len(sets[i] | sets[j]):
                    lowest[i] = min(lowest[i], lowest[j])
        if before == lowest:
            break
    return {i: (len(sets[i]), lowest[i]) for i in sets}


def test_parity_sketches_never_differ_more_than_their_sets():
    rng = random.Random(2)
    sets = [set(), {5}] + [set(rng.sample(range(3000), n)) for n in (3, 40, 41, 300, 310, 700, 1500, 1500)]
    sets += [sets[-1] | set(range(3000, 3100)), sets[-2] - set(range(900))]
    owner = np.concatenate([np.full(len(values), i) for i, values in enumerate(sets)]).astype(np.int64)
    shingles = np.array([value for values in sets for value in values], np.uint64)
    sketches = near_duplicates.parity_sketches(owner, shingles, np.array([len(values) for values in sets])).to_pylist()
    for a, x in zip(sets, sketches, strict=True):
        for b, y in zip(sets, sketches, strict=True):
            differ = near_duplicates.differing_cells(x, y)
            assert differ <= len(a ^ b) and differ % 2 == len(a ^ b) % 2
            if min(len(a), len(b)) >= max(40, 0.85 * max(len(a), len(b))) and len(a & b) < 0.7 * len(a | b):
                # Sets of like size are told apart at a similarity of 85 %, where sets differ in at most 15 of 185 parts of both sizes.
                assert differ * 185 > (len(a) + len(b)) * 15


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_lose_no_link(docs, texts, width, percent):
    got = near_duplicates.similar_documents(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components_by_hand(texts, width, percent)
    assert len(got) == len(texts)


def test_a_large_group_of_near_copies_gives_few_pairs(spark, monkeypatch):
    # Made-up copies of one text with one or two words changed. Those with two are similar to the original, but not to the others.
    rng = random.Random(4)
    original = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = {90: " ".join(original)}
    for i in (i for i in range(240) if i != 90):
        places = rng.sample(range(4, 146), 1 + (i % 3 > 0))
        texts[i] = " ".join(f"new{i}" if j in places else word for j, word in enumerate(original))
    compared, stored = [], near_duplicates.stored

    def counted(df, job):
        out = stored(df, job)
        compared.append(out.count() if out.columns == ["a", "b"] else 0)
        return out

    monkeypatch.setattr(near_duplicates, "stored", counted)
    got = near_duplicates.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components_by_hand(texts, 4, 85)
    assert sum(compared) < 15 * len(texts)


def test_one_document_of_each_group_stays(docs, texts, none):
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in components_by_hand(texts, 5, 80).values()}
    assert near_duplicates.one_of_each_group(none).count() == 0


def test_passages_of_earlier_documents_go(docs, texts, none):
    width, first, expected = 5, {}, {}
    for i in sorted(texts):
        words = words_of(texts[i])
        for j in range(len(words) - width + 1):
            first.setdefault(tuple(words[j : j + width]), i)
    for i, text in texts.items():
        words = words_of(text)
        keep = [True] * len(words)
        for j in range(len(words) - width + 1):
            if first[tuple(words[j : j + width])] < i:
                keep[j : j + width] = [False] * width
        expected[i] = (" ".join(w for w, k in zip(words, keep, strict=True) if k), len(words), keep.count(False))
    got = repeated_passages.remove_repeated_passages(docs, width).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_benchmark_items_are_found_with_two_words_replaced(spark, none):
    """Every pair of words replaced in a window of 13, and a third one, which makes it another text."""
    item = [f"item{i}" for i in range(13)]
    rows, n = [], 0
    for a in range(13):
        for b in range(a + 1, 13):
            changed = [("other" if i in (a, b) else w) for i, w in enumerate(item)]
            rows.append((n, "Before, it said: " + " ".join(changed).upper() + "! And then", "held"))
            changed[next(i for i in range(13) if i not in (a, b))] = "third"
            rows.append((n + 1, " ".join(changed), "free"))
            n += 2
    docs = spark.createDataFrame([*rows, (-1, None, "free"), (-2, "", "free")], "doc_id long, text string, node string")
    benchmark = spark.createDataFrame([(1, ", ".join(item)), (2, None), (3, "too short"), (1, ", ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows if r[2] == "held"}
    assert {(r.item_id, r.last_word - r.first_word, r.agreeing_words) for r in found} == {(1, 12, 11)}
    assert {r.node for r in decontamination.without_benchmark(docs, benchmark).collect()} == {"free"}
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.benchmark_overlaps(none, benchmark).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    """Items of 4 to 12 words, quoted at the start, in the middle and at the end, with a word changed, and cut short."""
    items, rows, expected = {}, [], set()
    for n in range(4, 13):
        words = [f"w{n}x{i}" for i in range(n)]
        items[n] = " ".join(words)
        for case, (before, after) in enumerate([(0, 9), (9, 9), (9, 0), (0, 0)]):
            rows.append((n * 10 + case, " ".join(["before"] * before + words + ["after"] * after).upper()))
            if n >= 5:
                expected.add((n * 10 + case, n, before, before + n - 1, n))
        rows.append((n * 10 + 5, " ".join(["before", *words[:-2], "other", words[-1], "after"])))
        rows.append((n * 10 + 6, " ".join(words[:-1])))
        if n == 12:  # eleven words agree
            expected |= {(n * 10 + 5, n, 1, n, n - 1), (n * 10 + 6, n, 0, n - 2, n - 1)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert set(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("blocks", [[1], [3, 2], [1, 1, 98], [7, 11, 13, 1, 68], [333, 333, 334]])
def test_schedule_stays_within_one_block_of_its_targets(blocks):
    order, given = mixing.block_schedule(blocks), [0] * len(blocks)
    for place, source in enumerate(order, 1):
        given[source] += 1
        assert all(abs(done * sum(blocks) - n * place) < sum(blocks) for done, n in zip(given, blocks, strict=True))
    assert given == blocks


def test_mix_keeps_every_document_and_its_targets(docs, none):
    weights = {None: 0.2, "s0": 0.5, "s1": 0.2, "s2": 0.1}
    rows = mixing.in_mix_order(mixing.mix_sources(docs, weights, block_rows=2, cycle=10)).collect()
    assert len(rows) == docs.count() == len({r.mix_position for r in rows})
    assert [r.mix_position for r in rows] == sorted(r.mix_position for r in rows)
    full = [r.source for r in rows if r.all_sources_left]
    assert full
    for n in range(1, len(full) + 1):
        assert all(abs(full[:n].count(s) - w * n) < 2 * 2 for s, w in weights.items())
    assert mixing.mix_sources(none).count() == 0
    again = mixing.mix_sources(mixing.mix_sources(docs, weights), weights)
    assert len(set(again.columns)) == len(again.columns)
    assert again.count() == docs.count()
    with pytest.raises(KeyError):
        mixing.mix_sources(docs, {"s0": 1.0})


def test_long_mix_keeps_to_weights_that_fit_no_round_number(spark):
    """A third, a ten-thousandth and uneven rests, over thousands of blocks."""
    weights = {"third": 1 / 3, "rare": 0.0001} | {f"s{i}": (2 / 3 - 0.0001) / 19 for i in range(19)}
    names = [name for name, weight in weights.items() for _ in range(int(weight * 24_000) + 2)]
    docs = spark.createDataFrame([(i, "", name) for i, name in enumerate(names)], "doc_id long, text string, source string")
    rows = mixing.in_mix_order(mixing.mix_sources(docs, weights, block_rows=1)).select("source", "all_sources_left").collect()
    assert len(rows) == len(names)
    full = [r.source for r in rows if r.all_sources_left]
    assert len(full) > 20_000
    given = dict.fromkeys(weights, 0)
    for n, source in enumerate(full, 1):
        given[source] += 1
        if n % 97 == 0:
            assert all(abs(given[name] - weight * n) < 1 + 1e-9 for name, weight in weights.items())


def test_toxicity_on_held_out_texts(spark, none):
    """Made-up texts, of which the toxic ones hold one of a few marked words."""
    rng = random.Random(1)
    some = lambda toxic: " ".join([*(f"w{rng.randrange(300)}" for _ in range(40)), *(["Grumblish" + rng.choice("abc")] if toxic else [])])
    rows = [(i, some(i % 4 == 0), int(i % 4 == 0)) for i in range(800)] + [(800, None, None), (801, "", 0), (801, "", 0)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    examples = toxicity.learn_examples(docs, labels.where("doc_id < 600 or doc_id > 799"))
    got = docs.select("doc_id", toxicity.toxicity_of("text", examples, spark).alias("t")).collect()
    assert all((r.t.score >= 0.5) == (r.doc_id % 4 == 0) for r in got if 600 <= r.doc_id < 800)
    assert all(r.t.score < 0.5 for r in got if r.doc_id >= 800)
    empty = toxicity.learn_examples(none, labels)
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert docs.select(toxicity.toxicity_of("text", empty, spark)["score"].alias("s")).agg(F.max("s")).first()[0] == 0


def test_few_toxic_texts_among_many_labels(spark, monkeypatch):
    """Made-up texts, of which one in a hundred is toxic and holds a marked word; neither class is kept whole."""
    monkeypatch.setattr(toxicity, "EXAMPLES", 60)
    rng = random.Random(2)
    some = lambda toxic: " ".join([*(f"w{rng.randrange(300)}" for _ in range(30)), *(["Grumblish" + rng.choice("abc")] if toxic else [])])
    rows = [(i, some(i % 100 == 0), int(i % 100 == 0)) for i in range(10_000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 8000], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(docs, labels).where("doc_id >= 8000").collect()}
    assert kept == {i for i in range(8000, 10_000) if i % 100}


def test_rare_words_mark_toxic_texts(spark):
    """Made-up texts, where each toxic one holds one of sixty words that few others hold."""
    rng = random.Random(4)
    marks = ["".join(rng.choice("bcdfghjklmnpqrstvwxyz") for _ in range(8)) for _ in range(60)]
    some = lambda i: " ".join([*(f"w{rng.randrange(300)}" for _ in range(30)), *([marks[i // 2 % 60]] if i % 2 else [])])
    docs = spark.createDataFrame([(i, some(i)) for i in range(1440)], "doc_id long, text string")
    labels = docs.where("doc_id < 1200").selectExpr("doc_id", "cast(doc_id % 2 as int) AS toxic")
    asked = docs.where("doc_id >= 1200")
    examples = toxicity.learn_examples(docs, labels)
    got = asked.select("doc_id", toxicity.toxicity_of("text", examples, spark)["score"].alias("score")).collect()
    assert [r.doc_id for r in got if (r.score >= 0.5) != (r.doc_id % 2 == 1)] == []


def test_nearest_examples_are_exact():
    """Against cosines of every pair, worked out term by term."""
    import numpy as np

    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice([f"w{i % 20}" for i in range(300)] + [f"r{i}" for i in range(300)], 8)).encode() for _ in range(700)]
    toxic = np.array([b"w1 " in t or b"w2 " in t for t in texts])
    terms = np.unique(toxicity.terms_of(texts)[1])
    index = toxicity.index_examples(np.arange(700), texts, toxic, toxic.mean(), terms, rng.uniform(1, 5, len(terms)))
    assert 0 < len(index.common) < len(terms)
    weight_of = dict(zip(index.terms.tolist(), index.weights.tolist(), strict=True))

    def vector(text):
        held = toxicity.terms_of([text])[1].tolist()
        weights = {t: (1 + np.log(held.count(t))) * weight_of[t] for t in held}
        length = sum(w * w for w in weights.values()) ** 0.5
        return {t: w / length for t, w in weights.items()}

    vectors = [vector(text) for text in texts]
    near, place = toxicity.nearest_examples(toxicity.count_terms(texts[:50], terms), 50, index)
    for asked, found, at in zip(vectors, near, place, strict=False):
        cosines = np.array([sum(w * other.get(t, 0) for t, w in asked.items()) for other in vectors])
        assert np.allclose(-np.sort(-found), -np.sort(-cosines)[: toxicity.NEAREST], atol=1e-5)
        assert np.allclose(found, cosines[at], atol=1e-5)


def test_quality_tells_prose_from_junk_without_labels(spark, none):
    """Made-up prose, and junk of symbols and repeated lines."""
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "river", "window", "morning", "is", "letter"]) + rng.choice(["", "s"]) for _ in range(60))
    junk = lambda: "\n".join(["$$ ## %%%% buy@@@@ ||||"] * rng.randrange(5, 30))
    rows = [(i, prose() if i % 5 else junk()) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = quality.score_quality(docs, quality.learn_quality(docs)).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 5 > 0) for r in got if r.doc_id < 300]
    assert len(got) == 302
    assert sum(right) > 0.95 * len(right)
    assert quality.score_quality(none, quality.learn_quality(none)).count() == 0


def test_quality_knows_several_kinds_of_junk(spark):
    """Made-up prose, and made-up junk: symbols, capitals, and words said over and over."""
    rng = random.Random(6)
    nouns = [a + b for a in ("river", "stone", "water", "light", "field") for b in ("", "s", "side", "fall", "work", "way")]
    prose = lambda: " ".join(f"{rng.choice(['the', 'of', 'and', 'is'])} {rng.choice(nouns)}" for _ in range(40))
    kinds = [
        lambda: " ".join(f"{word} |||" for word in prose().split()),
        lambda: prose().upper(),
        lambda: " ".join(f"{word} {word} {word}" for word in prose().split()),
    ]
    rows = [(i, prose() if i % 5 else kinds[i // 5 % 3]()) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score >= 0.5 for r in quality.score_quality(docs, quality.learn_quality(docs)).collect()}
    wrong = [i for i in range(600) if got[i] != (i % 5 > 0)]
    assert len(wrong) <= 12, wrong


def test_digests_are_those_of_the_text(spark):
    row = spark.createDataFrame([("é",)], "text string").select(F.lower(F.hex(exact_dedup.text_digest("text")))).first()
    assert row[0] == hashlib.sha256("é".encode()).hexdigest()


def test_learning_from_more_examples_takes_little_more_memory():
    # Made up for the test: the same 400 words over and over, so that only the number of occurrences grows.
    text = b" ".join(b"word%d" % (i % 400) for i in range(4000))

    def peak(n: int) -> int:
        ids, toxic = np.arange(n), np.arange(n) % 2 == 0
        terms = np.unique(toxicity.terms_of([text])[1])
        tracemalloc.start()
        toxicity.index_examples(ids, [text] * n, toxic, 0.5, terms, np.ones(len(terms)))
        found = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found

    assert peak(800) < 2 * peak(200)
