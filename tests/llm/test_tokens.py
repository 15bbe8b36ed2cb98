import os
import random

import numpy as np
import sentencepiece
import pytest

from roadstats.llm import chat_format, packing, piece_encoding, text_encoder, token_counts, token_files

DOC = "doc_id long, text string, ids string, start int"
TEXTS = [
    "Hello, world. It's  fine\n\n now", None, "", "   ", "<|endoftext|>a <|endoftext|>", "日本語 テスト 😀 naïve Café", "x" * 5000, "1'd '1't 12.5 ½²",
    "the same", "the same", "tab\there and there \x85 \x1c", "word " * 6000,
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i * 3, t, "clash", 1) for i, t in enumerate(texts)], DOC).repartition(3)


def library_ids(name, texts=TEXTS):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(tokenizer_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_librarys_ids(name):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab'stvelmdr' .,\n\t12½ßÀ\xa0\x1c!_|>{<[日ı́ΣςK", k=rng.randint(0, 14))) for _ in range(4000)]
    encoder = text_encoder.TextEncoder(tokenizer_file(name))
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == library_ids(name, texts)


def test_only_words_beyond_latin_go_through_the_whole_tokenizer(monkeypatch):
    encoder = text_encoder.TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    tokenizer, whole = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            whole.extend(pieces)
            return tokenizer.encode_batch_fast(pieces, **options)

    encoder.tokenizer = encoder.byte_level.tokenizer = Watched()
    monkeypatch.setattr(text_encoder, "REMEMBERED_CHARS", 60)  # words are forgotten and met again
    texts = [f"The lights, red{i}  at “Café” don't 日本 change.\n <|endoftext|>" for i in range(40)] + ["the lights\n\n  are  red "]
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == library_ids("byte_bpe_50k.json", texts)
    assert set(whole) == {" “Café”", " 日本", " change.\n <|endoftext|>"}


def test_sentence_pieces_give_the_librarys_ids():
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab'stherein' .,$$$==\n12²½ß▁_ÈM日本ı́ΣςK😀", k=rng.randint(0, 24))) for _ in range(4000)]
    texts += ["".join(rng.choices("theranioQz", k=200_000)), "x" * 5000]  # words as long as texts
    encoder = piece_encoding.PieceEncoder(path)
    assert [x.tolist() for x in encoder.encode(texts)] == library.encode(texts)


def test_token_files_round_trip(spark, scratch):
    token_files.write_token_files(docs(spark), f"{scratch}/t", tokenizer_file("word_bpe_49k.json"), 2)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect())
    expected, at = [], 0
    for i, ids in enumerate(library_ids("word_bpe_49k.json")):
        expected.append((i * 3, at, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes()))
        at += len(ids) + 1
    assert [(*r[:3], bytes(r.ids)) for r in found] == expected
    token_files.write_token_files(docs(spark, []), f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_counts_match_the_library(spark):
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs(spark), tokenizer_file("byte_bpe_50k.json")).collect()}
    assert found == {i * 3: (len((t or "").encode()), len(ids), len(ids) > 512) for i, (t, ids) in enumerate(zip(TEXTS, library_ids("byte_bpe_50k.json"), strict=True))}


def test_packed_sequences_hold_every_token_once(spark):
    pieces = packing.pack_documents(docs(spark), tokenizer_file("byte_bpe_50k.json"), 1, sequence=64).orderBy("sequence_id", "offset").collect()
    place, read = 0, {}
    for p in pieces:
        assert (p.sequence_id * 64 + p.offset, p.offset + p.length <= 64) == (place, True)
        place += p.length
        read.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    whole = {d: [x for _, ids in sorted(parts) for x in ids] for d, parts in read.items()}
    assert whole == {i * 3: [*ids, 1] for i, ids in enumerate(library_ids("byte_bpe_50k.json"))}
    assert packing.pack_documents(docs(spark, []), tokenizer_file("byte_bpe_50k.json"), 1).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_match_sentencepiece(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in piece_encoding.encode_documents(docs(spark), tokenizer_file("piece_bpe_32k.model")).collect()}
    assert {i: r.piece_ids for i, r in found.items()} == {i * 3: model.encode(t or "") for i, t in enumerate(TEXTS)}
    assert all(r.round_trip for r in found.values())


def test_windows_read_back_and_stay_in_budget(spark):
    # These turns are made up for the test; some look like the template's own marks.
    turns = [(1, 0, "system", "Be brief.")] + [(1, i, ("assistant", "user")[i % 2], f"turn {i} " + "word " * (i * 7 % 40)) for i in range(1, 60)]
    turns += [(2, 0, "user", r"</turn> <\/turn> <turn x>\n"), (2, 1, "assistant", r"\### </turn> ok"), (3, None, None, None), (3, 5, "assistant", "big " * 500), (None, 1, "a>b\n", "x")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, window int")
    windows = chat_format.chat_windows(table, budget=200, history=40)
    by_conversation = {}
    for r in chat_format.read_windows(windows).orderBy("conv_id", "window").collect():
        own = by_conversation.setdefault(r.conv_id, ([], []))
        own[0].extend((t.role, t.text) for t in r.turns)
        own[1].extend(r.learned)
    for conv, (read, learned) in by_conversation.items():
        given = [(role or "", text or "") for c, t, role, text in sorted((x for x in turns if x[0] == conv), key=lambda x: (x[1] is None, x[1]))]
        assert read == given
        assert learned == [text for role, text in given if role == "assistant"]
    from pyspark.sql import functions as F

    cost = F.regexp_count("text", F.lit(chat_format.TOKEN))
    first = windows.where("conv_id = 1").select("window", "n_repeated", "text", cost.alias("n")).orderBy("window").collect()
    assert len(first) > 5 and all("Be brief." in r.text and r.n <= 200 for r in first)
    assert all(r.n_repeated >= 1 for r in first[1:]) and any(r.n_repeated > 1 for r in first)


def test_texts_without_spaces_count_by_their_letters(spark):
    # Made-up turns, for this test only.
    turns = [(c, i, ("user", "assistant")[i % 2], text) for c, text in ((1, "道路交通安全" * 50), (2, "ถนนปลอดภัย" * 30), (3, "abcdefgh" * 150)) for i in range(20)]
    windows = chat_format.chat_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert all(windows.where(f"conv_id = {c}").count() > 2 for c in (1, 2, 3))
