"""BPE, token files, packing and word pieces against the tokenizers library and plain Python."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martlet.llm import bpe, packing, token_files, tokens, wordpiece
from martlet.llm.lexicon import Lexicon, compile_lexicon


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_bpe_equals_library(odd_docs, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in bpe.encode_documents(odd_docs, path, size=5).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[i]["ids"]) == packed(ids)
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_bpe_passes_texts_to_python_once(odd_docs, tokenizers_dir, capsys):
    """Ids and decoded text come from one worker, which takes a text once."""
    bpe.encode_documents(odd_docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), size=5).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_bpe_splits_every_settled_character_as_the_library(tokenizers_dir):
    coder = bpe.Bpe(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    for code in [*range(0x180), *range(0x2010, 0x2028), *range(0x2030, 0x205F), 0x20AC]:
        text = f"a{chr(code)}1!{chr(code)} {chr(code)}b{chr(code)}"
        pieces = coder.library.pre_tokenizer.pre_tokenize_str(text)
        assert coder.words(text) == [text[a:b] for _, (a, b) in pieces], hex(code)


def test_many_new_words_take_bounded_memory(tokenizers_dir):
    """Made-up words, each met once: ids stay right while old words are let go."""
    coder = tokens.WordTokens(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    coder.words = tokens.MergedWords(coder.library.model, 50_000)
    rng = random.Random(1)
    for _ in range(60):
        text = " ".join("".join(rng.choices("theandionrö", k=rng.randint(3, 40))) for _ in range(100))
        assert coder.encode(text) == packed(coder.library.encode(text, add_special_tokens=False).ids)
        held = sum(tokens.ENTRY_BYTES + len(w) + len(ids) for w, ids in coder.words.items())
        assert held < 50_000 + 100 * 500


def test_lexicon_finds_its_words_only(tmp_path):
    rng = random.Random(2)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))) for _ in range(300)}
    entries = {w: list(w) for w in list(words)[:150]}
    compile_lexicon(entries, str(tmp_path / "x.npy"))
    lexicon, asked = Lexicon(str(tmp_path / "x.npy")), sorted(words) + [b""]
    for word, rank in zip(asked, lexicon.ranks(asked)):
        assert (lexicon.outputs(rank).tolist() if rank >= 0 else None) == entries.get(word)


def test_token_files_roundtrip(spark, odd_docs, texts, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(odd_docs, str(tmp_path / "orc"), path)
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "orc")).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        start += len(ids)


def test_packing_places_every_token_once(odd_docs, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    coded = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    pieces = packing.pack(packing.cut_documents(odd_docs, path, capacity=64), capacity=64).collect()
    assert sum(p["length"] for p in pieces) == sum(map(len, coded))
    used = {}
    for p in pieces:
        ids = coded[p["doc_id"]]
        assert bytes(p["ids"]) == packed(ids[p["start"] : p["start"] + p["length"]])
        assert p["start"] == 64 * p["piece"] and (p["length"] == 64 or p["start"] + p["length"] == len(ids))
        used.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for slots in used.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("seed", range(5))
def test_plan_equals_best_fit_one_by_one(seed):
    rng = random.Random(seed)
    histogram = {length: rng.randint(1, 40) for length in rng.sample(range(1, 51), 20)}
    rooms = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            fits = [r for r in rooms if r >= length]
            room = min(fits) if fits else 50
            if fits:
                rooms.remove(room)
            rooms.append(room - length)
    runs = packing.plan_bins(histogram, 50)
    bins = set()
    placed = 0
    ends = {(length, rank) for length, rank, *_ in runs.tolist()} | {(length, n) for length, n in histogram.items()}
    for length, rank, per_bin, first, _ in runs.tolist():
        until = min(r for k, r in ends if k == length and r > rank)
        bins |= {first + n // per_bin for n in range(until - rank)}
        placed += until - rank
    assert placed == sum(histogram.values()) and len(bins) == len(rooms)


def test_piece_counts_equal_greedy_search():
    rng = random.Random(3)
    pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(60)}
    counter, known = wordpiece.PieceCounter(pieces), pieces | {bytes([b]) for b in range(256)}
    for _ in range(2000):
        word = rest = bytes(rng.choices(b"abcd", k=rng.randint(0, 30)))
        count = 0
        while rest:
            rest = rest[max(k for k in range(1, len(rest) + 1) if rest[:k] in known) :]
            count += 1
        assert counter.count(word) == count


def test_empty_tables(no_docs, tokenizers_dir, spark, tmp_path):
    byte_level, word_level = (os.path.join(tokenizers_dir, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    assert bpe.encode_documents(no_docs, byte_level).count() == 0
    assert packing.pack(packing.cut_documents(no_docs, word_level)).count() == 0
    assert wordpiece.count_pieces(no_docs, word_level).count() == 0
    token_files.write_token_files(no_docs, str(tmp_path / "none"), word_level)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_word_piece_counts_of_odd_texts(odd_docs, tokenizers_dir):
    rows = wordpiece.count_pieces(odd_docs, os.path.join(tokenizers_dir, "word_bpe_49k.json")).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_tokens"]) for r in rows[:5]] == [(0, 0), (0, 0), (0, 0), (1, 1), (4, 4)]
    assert all(r["n_tokens"] >= r["n_words"] for r in rows)


def test_word_pieces_of_any_script_keep_word_ends(spark, tokenizers_dir):
    """Greedy search over the vocabulary's own symbols, in the words the library splits."""
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    vocab = library.get_vocab()

    def greedy(word):
        count, at = 0, 0
        while at < len(word):
            ends = (k for k in range(len(word), at, -1) if word[at:k] + ("</w>" if k == len(word) else "") in vocab)
            at, count = next(ends), count + 1
        return count

    made_up = [
        "theing ofand unworthiness, overtheworld!", "Привет, мир! Хорошо.", "猫が座った。犬も\u3000走った", "naïve cafe\u0301s ＴＨＥ",
        " ".join(a + b for a in ("the", "ing", "over", "kar", "str") for b in ("and", "er", "tion", "zq", "lichen")),
    ]
    rows = wordpiece.count_pieces(spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string"), path).collect()
    for row in rows:
        words = [w for w, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(row["text"]))]
        assert (row["n_words"], row["n_tokens"]) == (len(words), sum(map(greedy, words))), row["text"]
