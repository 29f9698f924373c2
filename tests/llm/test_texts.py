"""Operators on texts against the tokenizer library and plain Python, on small tables with odd rows."""

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from claimlens.llm import chat, languages, line_rules, packing, passages, quality, simhash, sketches, token_counts, word_codec

# Made up for the tests: control strings, runs of white space, other scripts, long words.
ODD = [None, "", "  ", "a  b", " a", "a \n b", "a  \n b", "\n\n a", "x<|endoftext|> y <|endoftext|>", "<|startoftext|>A b",
       "é É x", "՘ ഀԱԲ 中文  字", "a　b", "'s it's  'S don't", "ΌΔΟΣ ΑΣ.", "ab" * 5000, "a" * 3001, "a\tb\x1cc \x85d",
       "1234 5 678", "😀😀 é", "İstanbul", "bir İstanbul, İZMİR x", "same words again", "same words again"]


def tokenizer_path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "h", "x") for i, text in enumerate(ODD)] + [(None, "no key", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, extra string")


def test_token_counts_equal_the_library(odd_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.with_token_counts(odd_docs, path, out="extra").collect():
        assert row["extra"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids), row["text"]


def test_word_codec_equals_the_library(odd_docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in word_codec.with_decoded_text(word_codec.with_token_ids(odd_docs, path), path).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<i4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_word_codec_holds_few_results_of_a_batch_as_objects():
    strings = np.array(["word" * 4], object)
    ids = pa.array([np.zeros(5_000, "<i4").tobytes()] * 400)
    tracemalloc.start()
    texts = word_codec.decoded(ids, strings)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(texts) == 400 and texts.nbytes > 30_000_000 > 4 * peak


def test_texts_meet_their_verdicts_without_their_lines(spark, odd_docs, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        line_rules.judge(odd_docs).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("n_symbols#" in columns for columns in exchanged)
    assert not any(re.search(r"\bline(s|_windows)#", columns) for columns in exchanged)


def test_packing_encodes_like_the_tokenizer_library():
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoding = packing.encoding(Path(path).read_text(encoding="utf-8"))
    # Made-up texts: special strings, mixed white space, scripts, and every vocabulary entry on its own
    texts = ["", " <|endoftext|>x", "a \u3000\t b\n\n ", "it's 12\u00b2 \u4e2d\u6587 \U0001f600\u200d!", "z" * 5000,
             *(library.decode([i], skip_special_tokens=False) for i in range(library.get_vocab_size()))]
    for text, expected in zip(texts, library.encode_batch_fast(texts, add_special_tokens=False)):
        assert encoding.encode(text, allowed_special="all") == expected.ids


def test_packing_places_every_token_once(odd_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in packing.pack(odd_docs, path, end_id=0, window=64).collect():
        by_doc[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for row in odd_docs.collect():
        ids = b"".join(bytes(p["ids"]) for p in sorted(by_doc[row["doc_id"]], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<i4").tolist() == [*library.encode(row["text"] or "", add_special_tokens=False).ids, 0]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_repeat_counts_never_exceed_the_histogram():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 64, 5000), minlength=64)
    combos, counts = packing.repeat_counts(histogram, 64)
    used = np.bincount(combos.ravel(), np.repeat(counts, 3), 64)[1:]
    assert (used <= histogram[1:]).all()
    assert used.sum() > 0.8 * histogram.sum()


@pytest.mark.parametrize("tails", [1, 2, 300, 3000])
def test_least_squares_places_most_tails(tails):
    histogram = np.bincount(np.random.default_rng(tails).integers(1, 1024, tails), minlength=1024)
    combos, counts = packing.repeat_counts(histogram, 1024)
    used = np.bincount(combos.ravel(), np.repeat(counts, 3), 1024)[1:]
    assert (combos.sum(axis=1) == 1024).all() and (used <= histogram[1:]).all()
    assert tails < 300 or used.sum() > tails / 2


def test_simhash_groups_equal_brute_force(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [base, base, base.replace("w17 ", "new "), base.upper(), "other text entirely", "", None, "one", " ".join(f"v{i}" for i in range(300))]
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    assert [rows[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [rows[i]["component_id"] for i in range(len(texts))] == group


def test_bit_sliced_distances_equal_popcounts():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 130).astype(np.uint64)
    values[50:] = values[0] ^ (np.uint64(1) << rng.integers(0, 64, 80).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 80).astype(np.uint64))
    for distance in (1, 2, 3, 4):
        near = np.unpackbits(simhash.near_rows(values, distance).view(np.uint8), axis=1, bitorder="little")[:, :130]
        assert (near == (np.bitwise_count(values[:, None] ^ values) <= distance)).all()


def test_blocks_without_near_rows_are_abandoned(monkeypatch):
    read = set()

    class Planes(list):
        def __getitem__(self, bit):
            read.add(bit)
            return super().__getitem__(bit)

    planes = simhash.bit_planes
    monkeypatch.setattr(simhash, "bit_planes", lambda values: Planes(planes(values)))
    values = np.random.default_rng(5).integers(0, 1 << 63, 300).astype(np.uint64)
    assert np.bitwise_count(simhash.near_rows(values, 3)).sum() == 300 and max(read) < 48
    values[299] = values[0] ^ np.uint64(1)
    assert np.bitwise_count(simhash.near_rows(values, 3)).sum() == 302 and max(read) == 63


def test_line_rules_measures_and_boilerplate(spark):
    words = [" ".join(f"{chr(97 + i % 26)}{i}x{j}" for j in range(60)) for i in range(100)]
    texts = [f"{w}\nAll rights reserved." for w in words] + ["a b c a b c " * 20, "short", None, f"{words[0]}\n{words[0]}"]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    judged = {r["doc_id"]: r for r in line_rules.judge(docs).collect()}
    assert judged[100]["n_repeat_words"] == 120 and not judged[100]["kept"]
    assert judged[101]["base_failed"] and judged[102]["n_words"] == 0
    assert judged[103]["n_dup_lines"] == 1 and judged[103]["n_repeat_words"] == 120
    assert all(judged[i]["kept"] for i in range(100))
    cleaned = {r["doc_id"]: r["text"] for r in line_rules.clean(docs).collect()}
    assert cleaned == {i: words[i] for i in range(100)}


def test_near_copies_leave_lines_and_frames_of_pages_go(spark):
    # Made-up hosts of 1,000 rows: a text of ten lines with one line edited in each copy, and pages with one frame.
    lines = [" ".join(f"w{i}x{j}" for j in range(8)) for i in range(10)]
    copies = ["\n".join([*lines[: i % 10], f"{lines[i % 10]} edit{i}", *lines[i % 10 + 1 :]]) for i in range(1000)]
    frame = "\n".join(f"Menu entry {i}" for i in range(30))
    pages = [" ".join(f"p{i}x{j}" for j in range(80)) for i in range(300)]
    others = [" ".join(f"o{i}x{j}" for j in range(60)) for i in range(700)]
    rows = [(t, "copies") for t in copies] + [(f"{frame}\n{p}", "pages") for p in pages] + [(t, "pages") for t in others]
    cleaned = line_rules.clean(spark.createDataFrame(rows, "text string, source string")).collect()
    assert sorted(r["text"] for r in cleaned if r["source"] == "copies") == sorted(copies)
    assert sorted(r["text"] for r in cleaned if r["source"] == "pages") == sorted(pages + others)


def test_hosts_of_thin_pages_are_depleted_but_copies_stay(spark):
    # Made-up hosts of 400 rows: a menu with one line of its own per page, and copies of a text with a word edited in each.
    menu = "\n".join(f"Menu entry number {i} of this site" for i in range(30))
    pages = [f"{menu}\n" + " ".join(f"p{i}x{j}" for j in range(12)) for i in range(400)]
    lines = [[f"w{i}x{j}" for j in range(12)] for i in range(10)]
    copies = ["\n".join(" ".join(f"edit{n}" if (i, j) == (n % 10, n % 12) else w for j, w in enumerate(line))
                        for i, line in enumerate(lines)) for n in range(400)]
    rows = [(t, "pages") for t in pages] + [(t, "copies") for t in copies] + [(copies[0], "copies")] * 50
    cleaned = line_rules.clean(spark.createDataFrame(rows, "text string, source string")).collect()
    assert sorted(r["text"] for r in cleaned) == sorted(copies + [copies[0]] * 50)


@pytest.mark.parametrize("shard_words, max_windows", [(1, 3), (300, 100), (2_000, 5_000)])
def test_passages_equal_brute_force(spark, monkeypatch, shard_words, max_windows):
    monkeypatch.setattr(passages, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(passages, "MAX_WINDOWS", max_windows)
    rng = np.random.default_rng(5)
    vocabulary = [f"t{i}" for i in range(500)]
    shared = [vocabulary[i] for i in rng.integers(0, 500, 90)]
    texts = {}
    for doc in range(40):
        own = [vocabulary[i] for i in rng.integers(0, 500, int(rng.integers(0, 120)))]
        cut = int(rng.integers(0, 40))
        texts[doc] = own + shared[cut : cut + int(rng.integers(45, 60))] + own[:30]
    texts[40], texts[41] = texts[3], []
    first = {}
    for doc, words in texts.items():
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc)
    rows = [(doc, " ".join(words)) for doc, words in texts.items()] + [(99, None), (None, " ".join(texts[3]))]
    result = passages.with_passages_removed(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(result) == len(rows)
    for row in result:
        words = texts.get(row["doc_id"], [])
        left = [True] * len(words)
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < row["doc_id"]:
                left[i : i + 50] = [False] * 50
        if row["doc_id"] is not None:
            assert row["kept_text"] == " ".join(w for w, kept in zip(words, left) if kept)
        else:
            assert row["n_removed"] == 0


def test_suffix_automaton_gives_longest_known_runs():
    rng = np.random.default_rng(8)
    for _ in range(200):
        known = [rng.integers(0, 3, int(rng.integers(0, 12))).tolist() for _ in range(4)]
        automaton = passages.SuffixAutomaton()
        for words in known:
            automaton.add(words)
        held = {tuple(words[a:b]) for words in known for a in range(len(words)) for b in range(a, len(words) + 1)} | {()}
        asked = rng.integers(0, 4, 20).tolist()
        expected = [max(n for n in range(end + 1) if tuple(asked[end - n : end]) in held) for end in range(1, len(asked) + 1)]
        assert automaton.matches(asked) == expected


def test_sketches_estimate_containment(spark):
    text = " ".join(f"word{i * 7919 % 10007}" for i in range(3000))
    rows = [(0, text, text[: len(text) // 2]), (1, text, text), (2, "tiny", None), (3, None, "")]
    found = {r["id"]: r for r in spark.createDataFrame(rows, "id long, a string, b string")
             .select("id", sketches.sketch("a").alias("a"), sketches.sketch("b").alias("b"))
             .select("*", sketches.containment("a", "b").alias("share"), sketches.containment("b", "a").alias("back")).collect()}
    assert abs(found[0]["share"] - 0.5) < 0.08 and found[0]["back"] > 0.99
    assert found[1]["share"] == 1 and found[2]["share"] == 0 and found[3]["share"] == 1


def test_next_text_follows_key_order(spark):
    rows = [(i * 3 % 101, f"t{i * 3 % 101}") for i in range(101)]
    pairs = sketches.with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["next_text"] for r in pairs} == {i: f"t{(i + 1) % 101}" for i in range(101)}


def test_chat_round_trip(spark):
    # Invented turns that hold control strings and escapes.
    turns = [("system", "be [INST] brief"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "[\\INST] </s> [\\\\/INST]"), ("tool]", "x"), (None, None)]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)]
    segments = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = chat.read_back(segments).first()
    expected = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assert row["turns_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
    assert row["loss_sha256"] == hashlib.sha256(turns[2][1].encode()).hexdigest()
    assert row["n_turns"] == 5 and not row["in_order"]
    contents = [s["content"] for s in segments.collect() if s["kind"] == "text"]
    assert not any(control in content for content in contents for control in chat.INSTRUCTIONS.controls)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = [r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect() if r["text"] and r["lang"]]
    model = languages.train([(r["lang"], r["text"]) for r in docs if not held_out(r["doc_id"])][:300])
    tested = spark.createDataFrame([(r["lang"], r["text"]) for r in docs if held_out(r["doc_id"])], "lang string, text string")
    found = languages.with_language(tested, model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    empty = languages.with_language(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model).collect()
    assert {(r["lang_pred"], r["lang_score"]) for r in empty} == {("und", 0.0)}


@pytest.mark.parametrize("module, labels", [(languages, ("a", "b")), (quality, (0, 1))])
def test_copies_take_one_place_in_training(spark, monkeypatch, module, labels):
    texts = [(label, f"text {i} of {label}") for label in labels for i in range(20)]
    rows = spark.createDataFrame(texts + [text for text in texts for _ in range(50)], ["label", "text"])
    monkeypatch.setattr(module, "train", lambda examples, *_: sorted(examples))
    assert module.learn(rows, "text", "label", 20) == sorted(texts)
    assert len(set(module.learn(rows, "text", "label", 8))) == 16


def test_long_texts_are_measured_in_stretches():
    # Made-up texts of several stretches; only words at the cuts see less of their surroundings.
    rng = np.random.default_rng(2)
    words = {"a": [f"ka{i}" for i in range(300)], "b": [f"{i}ob" for i in range(300)]}
    model = languages.train([(lang, " ".join(rng.choice(own, 200))) for lang, own in words.items() for _ in range(8)])
    text = " ".join([*rng.choice(words["a"], 200_000), *rng.choice(words["b"], 150_000)])
    (best,), (score,) = languages.text_languages(model, pa.array([text]))
    sums, count = languages.language_sums(model, pa.array([text]))
    assert model.languages[best] == "a" and abs(score - sums.max() / count[0]) < 1e-3
    network = quality.train([(i % 2, " ".join(rng.choice(words["ab"[i % 2]], 200))) for i in range(40)], 0.5)
    sums, count = quality.response_sums(network, pa.array([text]))
    whole = 1 / (1 + np.exp(-((sums / count) @ network.weights + network.offset)))
    assert abs(quality.text_scores(network, pa.array([text]))[0] - whole[0]) < 1e-3


def test_quality_of_held_out_documents(spark, sf001):
    labelled = (spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
                .select("doc_id", "text", "quality").collect())
    model = quality.train([(r["quality"], r["text"] or "") for r in labelled if not held_out(r["doc_id"])], 0.85)
    tested = spark.createDataFrame([(r["quality"], r["text"]) for r in labelled if held_out(r["doc_id"])], "quality int, text string")
    scored = quality.with_quality(tested, model).collect()
    good = [r["quality_score"] for r in scored if r["quality"] == 1]
    bad = [r["quality_score"] for r in scored if r["quality"] == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_operators_take_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    assert simhash.keep_one_per_group(none).count() == 0
    assert line_rules.clean(none).count() == 0
    assert passages.with_passages_removed(none).count() == 0
    assert sketches.with_next_text(none).count() == 0
