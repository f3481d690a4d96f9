"""Removed repeats against a search through all strings of 100 bytes."""

import random
import tracemalloc

import numpy as np

from wahlstrom.llm import repeated_spans
from wahlstrom.llm.repeated_spans import anchors, matched_extents, part_known, part_places, prefix_intervals, remove_repeats, strings_at

SCHEMA = "doc_id long, text string, begin int, removed int"


def _brute(rows):
    seen, found = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        found.append((doc_id, len(data), sum(gone), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return found


def _rows():
    source = random.Random(5)

    def make(n):
        return "".join(source.choices("abcdeé \n日", k=n))

    passages = [make(n) for n in (60, 99, 100, 101, 130, 400)]
    texts = [None, "", "short", "z" * 700, "ab" * 200, "z" * 100, "z" * 99, passages[2], passages[3]]
    for _ in range(60):
        parts = source.choices(passages, k=source.randint(0, 3)) + [make(source.randint(0, 150))]
        source.shuffle(parts)
        texts.append("".join(parts))
    copy = make(900)
    texts += [copy, copy, copy[:450] + "!" + copy[450:], copy[300:500], copy[1:]]
    source.shuffle(texts)
    return [(i * 2, text, 0, 0) for i, text in enumerate(texts)]


def test_removed_bytes_match_brute_force(spark):
    rows = _rows()
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    got = sorted((r.doc_id, r.n_bytes, sum(s.end - s.begin for s in r.removed), bytes(r.kept)) for r in found)
    assert got == _brute(rows)
    assert all(a.end < b.begin for r in found for a, b in zip(r.removed, r.removed[1:], strict=False))


def test_grams_with_many_surroundings_match_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame([*rows, *rows[:9]], SCHEMA).repartition(7)
    for most_contexts in (1, 4):
        found = remove_repeats(docs, most_contexts=most_contexts).dropDuplicates(["doc_id"]).collect()
        assert sorted((r.doc_id, r.n_bytes, sum(s.end - s.begin for s in r.removed), bytes(r.kept)) for r in found) == _brute(rows)


def test_a_shared_passage_with_different_edges_is_sent_once():
    source = random.Random(8)
    passage, *edges = ["".join(source.choices("abcdefgh", k=150)).encode() for _ in range(401)]
    texts = [before + passage + after for before, after in zip(edges[::2], edges[1::2], strict=True)]
    found = [strings_at(i, np.ones(len(at), bool), counts, hashes, start) for i, _, at, _, _, counts, hashes, start in anchors(texts)]
    parted = part_known(np.concatenate(found))
    earliest, known = parted[parted["known"] == 0], parted[parted["known"] == 1]
    assert len(earliest) == len(np.unique(earliest["hash"])) == len({text[i : i + 100] for text in texts for i in range(351)})
    assert sorted(known["doc"].tolist()) == list(range(1, 200))
    assert len(np.unique(known["hash"])) == 199


def test_anchors_fill_buckets_evenly():
    text = "".join(random.Random(9).choices("abcdefgh", k=200_000)).encode()
    grams = next(anchors([text]))[3]
    assert np.bincount((grams >> np.uint64(60)).astype(int), minlength=16).max() < 2 * len(grams) / 16


def test_stretches_of_a_long_text_have_the_anchors_of_the_whole(monkeypatch):
    text = "".join(random.Random(10).choices("abcdefgh", k=20_000)).encode()
    (_, _, at, grams, around, counts, hashes, _), *others = anchors([text])
    assert not others
    whole = set(zip(at.tolist(), grams.tolist(), around.tolist(), strict=True))
    strings = strings_at(0, np.ones(len(at), bool), counts, hashes, 0)
    for size in (1, 70, 999, 19_900):
        monkeypatch.setattr(repeated_spans, "BYTES_AT_ONCE", size)
        cut = text[: 2000 if size == 1 else None]
        found = list(anchors([cut]))
        assert len(found) == -(-(len(cut) - 99) // size)
        if cut is not text:
            continue
        assert {one for _, _, at, grams, around, *_ in found for one in zip(at.tolist(), grams.tolist(), around.tolist(), strict=True)} == whole
        parts = [strings_at(0, np.ones(len(at), bool), counts, hashes, start) for _, _, at, _, _, counts, hashes, start in found]
        assert (np.concatenate(parts) == strings).all()


def test_long_texts_take_bounded_memory():
    text = random.Random(11).randbytes(8_000_000)
    tracemalloc.start()
    n = sum(len(at) for _, _, at, *_ in anchors([text]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n > len(text) / 70
    assert most < 100_000_000


def test_a_passage_of_all_documents_is_sent_once():
    places = np.zeros(5000, repeated_spans._PLACE)
    places["around"], places["doc"], places["at"] = 7, np.arange(5000)[::-1], 90
    grams, earliest, later = part_places(np.full(5000, 3, np.uint64), places)
    assert (grams.tolist(), earliest["doc"].tolist()) == ([3], [0])
    assert later[["doc", "begin", "end"]].tolist() == [(i, 22, 190) for i in range(1, 5000)]
    assert len(np.unique(later["hash"])) == 4999


def test_repeated_and_null_ids(spark):
    text = "".join(random.Random(6).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(1, text, 0, 0), (1, text, 0, 0), (2, text, 0, 0)], SCHEMA)
    assert sorted((r.doc_id, len(r.kept)) for r in remove_repeats(docs).collect()) == [(1, 300), (1, 300), (2, 0)]
    docs = spark.createDataFrame([(None, text, 0, 0), (2, text, 0, 0)], SCHEMA)
    assert {(r.doc_id, len(r.kept)) for r in remove_repeats(docs).collect()} == {(None, 300), (2, 0)}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_prefix_intervals():
    suffixes = sorted(["banana"[i:] for i in range(6)])  # a ana anana banana na nana
    common = [0, 1, 3, 0, 0, 2]
    assert sorted((tuple(suffixes[a:b]), n) for a, b, n in prefix_intervals(common, 1)) == [
        (("a", "ana", "anana"), 1),
        (("ana", "anana"), 3),
        (("na", "nana"), 2),
    ]


def test_match_with_an_occurrence_that_is_no_neighbour():
    gram = b"g" * 32
    lefts = [b"L" * 68, b"X" * 68, b"L" * 68]
    rights = [gram + b"a" * 68, gram + b"b" * 68, gram + b"c" * 68]
    assert matched_extents(lefts, rights) == {2: (68, 32)}
