"""The text operators against brute force, on small rows that the tests build."""

import hashlib
import json
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm import neighbours, similar
from tablewash.llm.fingerprints import fingerprint_with_edits, lexicon
from tablewash.llm.jobs import GOOD_ENOUGH, document_quality
from tablewash.llm.mixing import mix_sources
from tablewash.llm.neighbours import nearest
from tablewash.llm.packing import hilbert_key, pack
from tablewash.llm.quality import FactorisationMachine, fit_quality, score_quality
from tablewash.llm.repeats import SuffixSorter, difference_cover, remove_repeats
from tablewash.llm.sequences import open_sequences, read_documents, write_sequences
from tablewash.llm.similar import similar_groups
from tablewash.llm.tokencount import count_tokens, count_words
from tablewash.llm.urls import filter_urls, held_out_scores, score_urls
from tablewash.sources.workspace import run_dir

SCHEMA = "doc_id long, text string, source string, `text_hash` string, place string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, nulls, empty, very long and non-ASCII ones."""
    draw = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzéß"))
    words = ["".join(draw.choice(letters, draw.integers(2, 9))) for _ in range(900)]
    text = lambda n: " ".join(draw.choice(words, n))
    base, passage = text(150), text(40)
    texts = [base, base, base.replace(" a", " b", 1), " ".join([*base.split()[:149], "new"]), base.upper(), None, "", "  \n ",
             "one", "one", "Two words", passage, *[f"{text(30)} {passage}\n{text(30)}" for _ in range(6)], "x" * 30_000, text(4000), *[text(60) for _ in range(12)]]
    found = [(k, t, f"s{k % 3}" if k % 7 else None, "clash", None) for k, t in enumerate(texts)]
    return [*found, found[0], (None, "no id here", "s1", None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_a_plain_search(documents, nothing, rows):
    earlier, expected = set(), {}
    for doc, text in sorted({((r[0] if r[0] is not None else -1), r[1] or "") for r in rows}):
        data, gone = text.encode(), np.zeros(len(text.encode()), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in earlier:
                gone[p:p + 100] = True
            earlier.add(data[p:p + 100])
        expected[doc] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = remove_repeats(documents).select("row.doc_id", "kept").collect()
    assert len(found) == len(rows)
    assert {(-1 if r.doc_id is None else r.doc_id): bytes(r.kept) for r in found} == expected
    assert remove_repeats(nothing).count() == 0


def test_suffixes_with_equal_beginnings_stand_together():
    draw = np.random.default_rng(5)
    data = np.tile(draw.integers(97, 99, 700, dtype=np.uint8), 3)
    places = draw.permutation(len(data) - 100)
    order, new = SuffixSorter(data, 100).sort(places)
    strings = [data[p:p + 100].tobytes() for p in places[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [k == 0 or strings[k] != strings[k - 1] for k in range(len(strings))]
    cover = difference_cover(32)
    assert {(a - b) % 32 for a in cover for b in cover} == set(range(32))


def test_similar_groups_match_all_pairs(documents, nothing, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_groups(documents, 3, 90).filter("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}
    assert similar_groups(nothing, 3, 90).count() == 0


def test_sequences_and_packing_hold_every_id(spark, documents, nothing, rows, tokenizer_dir):
    from tokenizers import Tokenizer

    def ids(name, end):
        coder = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        return {r[0]: np.array(coder.encode(r[1] or "", add_special_tokens=False).ids + [end], "<u4") for r in rows}

    folder = run_dir(spark, "test-sequences")
    files = write_sequences(documents, f"{tokenizer_dir}/byte_bpe_50k.json", 2, folder, 64)
    expected, start = ids("byte_bpe_50k.json", 2), 0
    found = sorted(read_documents(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    for r in found:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(expected[r.doc_id]), zlib.crc32(expected[r.doc_id].tobytes()))
        start += r.n_tokens
    assert len(open_sequences(files.first().path).get_batch(0).column("ids")[0]) == 64
    assert read_documents(write_sequences(nothing, f"{tokenizer_dir}/byte_bpe_50k.json", 2, folder)).count() == 0

    expected, pieces = ids("word_bpe_49k.json", 1), pack(documents, f"{tokenizer_dir}/word_bpe_49k.json", 1, 128).collect()
    assert sum(p.length for p in pieces) == sum(len(expected[r[0]]) for r in rows)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        part = expected[p.doc_id][p.start:p.start + p.length]
        assert (p.length, p.ids_crc32, p.doc_tokens) == (len(part), zlib.crc32(part.tobytes()), len(expected[p.doc_id]))
        assert ends.get(p.sequence_id, 0) == p.offset
        ends[p.sequence_id] = p.offset + p.length
    assert all(size <= 128 and size & (size - 1) == 0 for size in ends.values())
    assert pack(nothing, f"{tokenizer_dir}/word_bpe_49k.json", 1).count() == 0


def test_hilbert_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_mix_meets_its_targets(documents, nothing, rows):
    found = mix_sources(documents).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r.size for r in found)
    assert sorted(found, key=str) == sorted(mix_sources(documents.repartition(7)).collect(), key=str)
    total, targets = {}, {r.source: (r.source_size, r.target) for r in found}
    for r in found:
        total[r.source] = total.get(r.source, 0) + r.taken
    assert all(abs(total[s] - target) <= 1 for s, (_, target) in targets.items())
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(targets, key=lambda s: (s is None, s)))}
    levels = [t / weights[s] for s, (size, t) in targets.items() if t < 3 * size - 1e-6]
    assert max(levels) - min(levels) < 1e-6 and abs(sum(t for _, t in targets.values()) - sum(r.size for r in found)) < 1e-6
    assert mix_sources(nothing).count() == 0


def test_fingerprints_tell_edits_from_other_texts(documents, nothing, rows):
    found = {r.doc_id: r for r in fingerprint_with_edits(documents, lexicon(documents)).collect()}
    assert found[0].fingerprint == found[1].fingerprint and found[8].fingerprint == found[9].fingerprint
    assert found[19].n_chars == len(rows[19][1]) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found.values())
    assert fingerprint_with_edits(nothing, lexicon(nothing)).count() == 0


def test_lexicon_counts_every_term_by_itself(spark):
    """Half a million rare words may not add up to frequent ones; only "common" words lie within the band."""
    texts = [" ".join(["the", f"common{k % 50}", *(f"rare{k}x{j}" for j in range(250))]) for k in range(2000)]
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    kept = {term for terms in json.loads(lexicon(documents, rarest=0.01, commonest=0.5)) for term in terms}
    words = spark.createDataFrame([(f"common{k}",) for k in range(50)], "word string")
    assert kept == {r[0] for r in words.select(F.xxhash64("word")).collect()}


def test_edited_texts_and_likeness_match_a_plain_computation(spark):
    draw = np.random.default_rng(8)
    texts = {k * 3: " ".join(f"w{x}é" for x in draw.integers(0, 300, draw.integers(0, 90))) for k in range(60)} | {500: None, 501: "a"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in fingerprint_with_edits(documents, lexicon(documents)).collect()}
    assert found.keys() == texts.keys()

    def alike(a, b):
        pairs = [(a[i:i + 4], b[i:i + 4]) for i in range(0, len(a), 4)]
        either = [x == y for x, y in pairs if (x, y) != ("----", "----")]
        return sum(either) / len(either) if either else 1.0

    order = sorted(texts, reverse=True)
    for one, after in zip(order, [*order[1:], order[0]]):
        text, row = texts[one] or "", found[one]
        half = len(text) // 2
        edited = text[:len(text) - half] + (texts[after] or "")[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_next == pytest.approx(alike(row.fingerprint, found[after].fingerprint))
        assert row.near_edited == pytest.approx(alike(row.fingerprint, row.edited_fingerprint))


def test_nearest_vectors_match_all_distances(spark):
    draw = np.random.default_rng(9)
    vectors = [(k, draw.normal(0, 10.0 ** draw.integers(-2, 3), 5).tolist()) for k in range(300)]
    vectors += [(300, vectors[7][1]), (301, None), (302, [0.0] * 5), (303, [float("nan")] * 5), (304, [1.0, None, 1.0, 1.0, 1.0]), vectors[3]]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    found = nearest(table, table.filter("vec_id % 50 = 0"), 10).collect()
    known = {k: np.array(v) for k, v in vectors if k < 301}
    for query in range(0, 301, 50):
        far = sorted((float(np.sqrt(((known[query] - v) ** 2).sum())), k) for k, v in known.items() if k != query)[:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == [k for _, k in far] and np.allclose([r.score for r in own], [d for d, _ in far])
    assert nearest(table.limit(0), table, 10).count() == 0


def test_vectors_beyond_the_known_distance_are_left_out():
    draw = np.random.default_rng(3)
    vectors, ids = draw.normal(size=(400, 8)), np.arange(400)
    known = neighbours._reach(ids[:20], vectors[:20], ids[:200], vectors[:200], 5).max(axis=1)
    rows, found, far = neighbours._tile(ids[:20], vectors[:20], ids[200:], vectors[200:], 5, known)
    distances = np.sqrt(((vectors[:20, None] - vectors[None, 200:]) ** 2).sum(axis=2))
    for k in range(20):
        near = [j for j in np.argsort(distances[k])[:5] if distances[k, j] <= known[k]]
        assert found[rows == k].tolist() == [200 + j for j in near] and np.array_equal(far[rows == k], distances[k, near])
    assert len(found) < 100


def test_finer_marks_never_tell_more_than_the_difference():
    draw = np.random.default_rng(4)
    for n, m in ((5, 9), (300, 300), (900, 1100)):
        kinds = draw.integers(0, 1 << 63, 2000, dtype=np.uint64)
        a, b = set(kinds[:n].tolist()), set(kinds[n // 2:n // 2 + m].tolist())
        rows, found = np.repeat([0, 1], [len(a), len(b)]), np.array([*a, *b], dtype=np.uint64)
        apart = similar._bins_apart(*similar._fine_marks(rows, found, 2))
        assert len(a ^ b) / 2 < apart <= len(a ^ b)


def test_word_counts_match_a_full_search():
    pieces = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -2.2, "aba": -2.4, "é": -3.0}

    def best(word):
        if not word:
            return 0.0, 0
        cuts = [(s + pieces[word[:k]], n + 1) for k in (1, 2, 3) if word[:k] in pieces and len(word) >= k for s, n in [best(word[k:])]]
        s, n = best(word[1:])
        return max([*cuts, (s - 13.0 * len(word[0].encode()), n + len(word[0].encode()))])

    words = sorted(["", "a", "abab", "ababa", "abz", "bé", "zßa"])
    assert list(count_words(words, pieces, 3)) == [best(w)[1] for w in words]


def test_token_counts_cover_every_row(documents, nothing, rows, tokenizer_dir):
    found = count_tokens(documents, f"{tokenizer_dir}/piece_bpe_32k.model")
    assert {(r.doc_id, r.n_words) for r in found.collect()} == {(r[0], len((r[1] or "").split())) for r in rows}
    assert count_tokens(nothing, f"{tokenizer_dir}/piece_bpe_32k.model").count() == 0


def test_url_rules_and_scores(spark):
    urls = [f"https://good.example/{k}/article" for k in range(60)] + [f"http://bad.example/win-{k}-bets" for k in range(60)]
    urls += ["https://A.Good.example/x", "https://other.example/7/article", "http://other.example/win-3-bets", None, "no address", "http://?q"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "good.example/"), ("block", "bad.example/"), ("block", "good.example/x")]
    found = {r.page_id: r for r in filter_urls(table, rules).collect()}
    assert (found[120].host, found[120].path, found[120].rule, found[120].verdict) == ("a.good.example", "/x", "good.example/x", "block")
    assert [found[k].verdict for k in (0, 60, 121, 122, 123, 124, 125)] == ["allow", "block", "allow", "block", "block", "block", "block"]
    assert (found[123].host, found[123].path, found[123].rule) == ("", "", None)
    assert filter_urls(table.limit(0), rules).count() == 0


def test_url_scores_match_models_with_a_count_for_every_context(spark):
    draw = np.random.default_rng(13)
    urls = [f"http://{side}.example/{''.join(draw.choice(list('abcdefghijklmnopqrstuvwxyzé'), 50))}" for side in ("good", "bad", "other") for _ in range(200)]
    counts = {"good": {}, "bad": {}}

    def contexts(url):
        data = b"\0" * 5 + url.encode()
        return [[(data[p - k:p], data[p]) for k in range(6)] for p in range(5, len(data))]

    for url in urls[:400]:
        own = counts["good" if "good" in url else "bad"]
        for context, letter in (pair for pairs in contexts(url) for pair in pairs):
            after = own.setdefault(context, {})
            after[letter] = after.get(letter, 0) + 1

    def likelihood(url, own):
        total = 0
        for pairs in contexts(url):
            chance = 1 / 256
            for context, letter in pairs:
                after = own.get(context, {})
                kinds = max(len(after), 1)
                chance = (after.get(letter, 0) + kinds * chance) / (sum(after.values()) + kinds)
            total += np.log(chance)
        return total / len(url.encode())

    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    found = {r.page_id: r.score for r in filter_urls(table, [("allow", "good.example"), ("block", "bad.example")]).collect()}
    expected = [likelihood(u, counts["good"]) - likelihood(u, counts["bad"]) for u in urls]
    assert np.allclose([found[k] for k in range(len(urls))], expected, atol=1e-9)


def test_a_url_does_not_vouch_for_itself(spark):
    """Random URLs with random verdicts: models that know a URL tell its verdict, held-out ones can't."""
    draw = np.random.default_rng(17)
    rows = [("".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 60)), ("allow", "block")[k % 2]) for k in range(400)]
    table = spark.createDataFrame(rows, "url string, verdict string").repartition(3)
    gaps = []
    for scored in (score_urls(table), held_out_scores(table)):
        found = scored.select("verdict", "score").collect()
        assert len(found) == 400
        gaps.append(np.subtract(*(np.mean([r.score for r in found if r.verdict == v]) for v in ("allow", "block"))))
    assert gaps[0] > 1 and abs(gaps[1]) < 0.05


def test_interactions_equal_a_sum_over_all_pairs():
    draw = np.random.default_rng(19)
    machine = FactorisationMachine(0.3, draw.normal(size=50), draw.normal(size=(50, 8)))
    sizes = [1, 7, 20]
    rows, numbers, values = np.repeat(np.arange(3), sizes), draw.integers(0, 50, 28), draw.normal(size=28)
    for row, found in enumerate(machine.raw(rows, numbers, values, 3)[0]):
        own = [(machine.vectors[n] * v, machine.weights[n] * v) for n, v in zip(numbers[rows == row], values[rows == row])]
        pairs = sum(own[a][0] @ own[b][0] for a in range(len(own)) for b in range(a))
        assert found == pytest.approx(0.3 + sum(w for _, w in own) + pairs)


def test_document_quality_learns_only_from_labels_that_are_not_held_out(spark, sf_mid):
    found = document_quality(spark, sf_mid).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    assert len(found) == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in found)
    good, bad = ([r.score for r in found if r.held_out and labels.get(r.doc_id) == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_quality_scores_on_held_out_texts(spark, sf_mid):
    documents, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    known = documents.join(labels.withColumnRenamed("quality", "label"), "doc_id")
    model = fit_quality(known.filter("doc_id % 3 > 0").select("text", "label"))
    tested = known.filter("doc_id % 3 = 0").select("doc_id", "text", "label")
    found = score_quality(tested, model, carried=("doc_id", "label")).select("row.label", "score").collect()
    good, bad = ([r.score for r in found if r.label == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    assert np.mean([g >= GOOD_ENOUGH for g in good]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a" * 50_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd.limit(0), model).count() == 0


def test_quality_sample_holds_copies_in_their_share(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("tablewash.llm.quality.train", lambda examples, n_features: seen.append(examples))
    rows = [(None, 0)] * 1000 + [("a copied text", 1)] * 1000 + [(f"text number {k}", k % 2) for k in range(1000)]
    table = spark.createDataFrame(rows, "text string, label int")
    for parts in (2, 5):
        fit_quality(table.repartition(parts), most_rows=300)
    numbers = [[(n.tobytes(), label) for n, _, label in examples] for examples in seen]
    assert numbers[0] == numbers[1] and 270 <= len(numbers[0]) <= 300
    times = sorted(numbers[0].count(example) for example in set(numbers[0]))
    assert all(70 <= n <= 101 for n in times[-2:]) and times[-3] < 5


def test_one_of_each_group_of_copies_stays(spark):
    from corpus_pipeline import keep_one_of_each_group
    twice, unnamed, mixed = (" ".join(f"{word}{k}" for k in range(40)) for word in ("twice", "unnamed", "mixed"))
    rows = [(7, twice), (7, twice), (None, unnamed), (None, unnamed), (None, unnamed + " more"), (None, mixed), (9, mixed), (8, mixed), (8, "another text"), (3, None)]
    table = spark.createDataFrame([(k, t, "s", len(t or "")) for k, t in rows], "doc_id long, text string, source string, n_chars long")
    found = [(r.doc_id, r.text) for r in keep_one_of_each_group(spark, table.repartition(3), "").collect()]
    assert len(found) == 5 and {(7, twice), (8, mixed), (8, "another text"), (3, None)} < set(found)
    assert sum(k is None and t.startswith(unnamed) for k, t in found) == 1


def test_marks_never_differ_in_more_bins_than_sets_in_shingles():
    from tablewash.llm.similar import MARK_WORDS, _marks
    draw = np.random.default_rng(5)
    common = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common[:k % 301], draw.integers(0, 1 << 63, k % 7, dtype=np.uint64)])) for k in range(2100)]
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    marks = _marks(rows, np.concatenate(sets), len(sets)).to_pylist()
    assert all(len(m) == MARK_WORDS for m in marks) and not any(marks[0])
    for a, b in draw.integers(0, len(sets), (500, 2)):
        bins = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(marks[a], marks[b]))
        assert bins <= len(np.setxor1d(sets[a], sets[b]))
