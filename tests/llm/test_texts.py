"""Token counts, packing, language, toxicity and chat formatting on small texts made here."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import chat, language, packing, tokens, toxicity
from encore.llm.queries import vocabulary

DOCS = "doc_id long, text string, lang string, source string, rank int, digest string"
#: Texts with odd white space, special tokens, several scripts and great length.
TEXTS = [
    "It's the first text, isn't it?",
    "  two  spaces \n and\tmore\r\n",
    "",
    None,
    "<|endoftext|>a <|endoftext|> b<|startoftext|>",
    "Ünïcödé 你好 🙂 ΑΣ İ ½ é",
    "word " * 30_000,
    "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, None, 1, "clash") for i, text in enumerate(TEXTS)] + [(None, "no id", None, None, 1, ""), (0, TEXTS[0], None, None, 1, "")]
    return spark.createDataFrame(rows, DOCS)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    found = tokens.count_tokens(docs, vocabulary("word_bpe_49k.json")).collect()
    given = docs.select("text").collect()
    assert [r.n_tokens for r in found] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in given]
    assert [r.n_bytes for r in found] == [len((r.text or "").encode()) for r in given]


def test_merges_follow_rank_then_place():
    ranks = {("a", "a"): 0, ("aa", "b"): 1, ("b", "c"): 2}
    assert tokens.merges_made(list("aaabc"), ranks) == 2  # aa a bc
    assert tokens.merges_made(list("aabc"), ranks) == 2  # aab c
    assert tokens.merges_made(["a"], ranks) == 0


def test_packed_pieces_hold_every_id_once(docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.where("doc_id > 0"), vocabulary("byte_bpe_50k.json"), end_id=1, longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS[1:], 1):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.doc_tokens == len(ids) for r in pieces)


def test_very_long_runs_of_blanks_are_packed(spark):
    text = "a" + " " * 2_000_000 + "b c"
    rows = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary("byte_bpe_50k.json"), end_id=1)
    ids = np.frombuffer(b"".join(r.ids for r in sorted(rows.collect(), key=lambda r: r.start)), "<u4")
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    assert np.array_equal(ids, [*library.encode(text, add_special_tokens=False).ids, 1])


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCS)
    assert tokens.count_tokens(empty, vocabulary("word_bpe_49k.json")).count() == 0
    assert packing.pack_documents(empty, vocabulary("byte_bpe_50k.json"), end_id=1).count() == 0
    model = language.learn_languages(empty)
    assert model.predict(["a text"]) == (["und"], [0.0])
    assert toxicity.learn_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int")) is None


def _read(spark, folder: str, name: str):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_languages_of_held_out_documents(spark, small_dir):
    docs = _read(spark, small_dir, "documents")
    model = language.learn_languages(docs.where("doc_id % 3 <> 0"))
    held = docs.where("doc_id % 3 = 0").select("lang", language.predicted_language(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in held]) > 0.97
    assert model.predict([None, "", "12 !", "the cat and the dog of the house"])[0] == ["und", "und", "und", "en"]


def test_texts_stay_when_no_language_can_be_learned(spark):
    rows = [(0, "a text", None), (1, "你好", None), (2, "12 !?", None), (3, None, None), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_known_languages(docs, language.learn_languages(docs))
    assert {r.doc_id for r in kept.collect()} == {0, 1}


def test_long_texts_are_learned_from(spark):
    books = [("the cat and the dog\n" * 2000, "en"), ("der Hund und die Katze\n" * 2000, "de")]
    docs = spark.createDataFrame(books, "text string, lang string")
    model = language.learn_languages(docs)
    assert model.predict(["the dog and the cat", "die Katze und der Hund"])[0] == ["en", "de"]
    passages = language.sample_labelled(docs, per_language=300, longest=20_000)
    assert passages["text"].str.len().sum() == sum(len(text) for text, _ in books)


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeiourstln") for _ in range(draw.randrange(2, 9)))
    # An invented insult stands in every other text.
    rows = [(i, " ".join([word() for _ in range(60)] + ["zwmpf"] * (i % 2 == 0)), i % 2 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows if i < 300], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    found = docs.where("doc_id >= 300").select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 2 == 0) for r in found]) > 0.9
    assert 0 <= model.score(*toxicity.WordHasher().encode(None)) < 0.5


@pytest.mark.parametrize(
    ("around", "insult"),
    [
        (lambda draw, word: f"honestly,{word}" if word else "honestly, fine", "blockhead"),  # no space after the comma
        (lambda draw, word: f"wonderful{word or 'night'}", "blockhead"),  # late in a long word
        (lambda draw, word: "".join(draw.choices("天地人山水火木金土日月", k=12)) + word + "風雨", "笨蛋"),  # without spaces
    ],
)
def test_toxicity_reads_all_of_a_text(around, insult):
    draw = random.Random(4)  # these texts are made up for the test
    toxic = np.arange(200) % 2
    texts = [f"{' '.join(draw.choices(['one', 'two', 'three', 'four'], k=5))} {around(draw, insult * int(t))}" for t in toxic]
    hasher = toxicity.WordHasher()
    model = toxicity.train([hasher.encode(text)[0] for text in texts[:150]], toxic[:150].astype(float))
    found = [model.score(*hasher.encode(text)) >= 0.5 for text in texts[150:]]
    assert np.mean(found == toxic[150:]) > 0.95


def test_tasks_pass_on_a_bounded_number_of_labels(spark):
    labels = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 10 = 0 AS int) AS toxic")
    docs = labels.selectExpr("doc_id", "concat('text ', doc_id) AS text")
    chosen = toxicity.labelled_texts(docs, labels)
    found = chosen.collect()
    assert sorted((r.lines, r.toxic) for r in found) == sorted((f"text\n{i}", int(i % 10 == 0)) for i in range(20_000))
    shares = np.bincount([r.share for r in found])
    assert len(shares) == 9
    assert shares.max() < 2500
    plan = chosen._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[1]
    assert plan.count("Exchange hashpartitioning") == 2  # texts and labels move once
    assert plan.count("Exchange") == 2


def test_toxicity_is_learned_from_long_texts(spark):
    # The insult is made up for the test.
    rows = [(i, "a quiet day at the sea " * 1000 + "zwmpf " * (i % 2), i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert [score >= 0.5 for score in toxicity.TextScorer(model).scores(["a day at the sea", "a day zwmpf at the sea"])] == [False, True]


def test_control_strings_in_chats_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", r"<\|end|> <\\|end|>", "", None, "<|image|>"]  # made up
    turns = [(1, i, "assistant" if i % 2 else None, text) for i, text in enumerate(texts)] + [(None, 0, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_turns(frame.withColumn("parts", chat.text_part(F.col("text"))))
    found = {r.conv_id: r for r in chat.digest_conversations(formatted).collect()}
    whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns[:-1])
    loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (found[1].n_turns, found[None].n_turns) == (6, 1)


def test_large_ids_next_to_null_ones_stay_apart(spark):
    turns = [(2**60 + 1, 0, "user", "one"), (2**60 + 2, 0, "user", "two"), (None, None, "user", "three")]  # made up
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
    formatted = chat.format_turns(frame.withColumn("parts", chat.text_part(F.col("text"))))
    found = chat.digest_conversations(formatted.coalesce(1)).collect()
    assert {r.conv_id: r.n_turns for r in found} == {2**60 + 1: 1, 2**60 + 2: 1, None: 1}


def test_attachments_keep_their_order_and_place(spark):
    parts = [("text", "a <|im", None, None), ("text", "age|> b", None, None), ("image", None, "one.png", 784.0 * 3), ("audio", None, "two.wav", 1.0)]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_turns(frame).first()
    assert [(a.type, a.uri, a.tokens) for a in row.attachments] == [("image", "one.png", 3), ("audio", "two.wav", 25)]
    assert [row.formatted[a.position :].startswith(chat.PLACEHOLDERS[a.type]) for a in row.attachments] == [True, True]
    assert chat.read_turns(row.formatted) == [("user", "a <|image|> b")]


def test_texts_scored_together_have_the_outcomes_of_each_alone(monkeypatch):
    model, hasher = toxicity.ToxicityModel(3), toxicity.WordHasher()
    texts = ["One, two;THREE\u2014four the is", None, "", "\u201cquoted\u201d \u2026 \u4f60\u597d\uff0c\u4e16\u754c", "...", "le chat est l\u00e0 x_1", "e\u0301te\u0301 \u0301a", "!"]
    texts += [" ".join(f"word{i * i % 97}" for i in range(n)) for n in (1, 2, 3, 50, 400)]
    expected = []
    for text in texts:
        lines, language = hasher.encode(text)
        expected.append((model.probability(model.word_responses(lines)), language))
    for limits in ((1 << 23, 1 << 14, 1 << 12), (40, 3, 5), (1, 1, 1)):
        for name, limit in zip(("BYTES_AT_ONCE", "NEW_WORDS_AT_ONCE", "WINDOWS_AT_ONCE"), limits, strict=True):
            monkeypatch.setattr(toxicity, name, limit)
        found = list(toxicity.TextScorer(model).outcomes(texts))
        assert [language for _, language in found] == [language for _, language in expected]
        assert [p for p, _ in found] == pytest.approx([p for p, _ in expected], abs=1e-6)


def test_windows_of_many_short_texts_are_compared_together(monkeypatch):
    model, compared = toxicity.ToxicityModel(), []
    responses = toxicity.ToxicityModel.responses
    monkeypatch.setattr(toxicity.ToxicityModel, "responses", staticmethod(lambda each: compared.append(len(each)) or responses(each)))
    toxicity.TextScorer(model).scores(["same words, same"] * 300)
    assert len(compared) == 1
