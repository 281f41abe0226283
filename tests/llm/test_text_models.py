"""Toxicity, decontamination and tokenising on small invented texts."""

import random

import numpy as np
import sentencepiece

from corpus import documents, prose
from retailkit.llm.decontamination import contaminated
from retailkit.llm.sentencepiece import Pieces, decode, encode, read_model, sentencepiece_model_pb2
from retailkit.llm.toxicity import score, train


def test_held_out_texts_are_told_apart(spark):
    # "badword" and "worseword" stand for insults; all texts are made up for the test.
    pick = random.Random(3)
    rows = []
    for i in range(600):
        words = prose(i, 40)
        if i % 3 == 0:
            words.insert(pick.randrange(40), pick.choice(["badword", "worseword"]))
        rows.append((i, " ".join(words), float(i % 3 == 0)))
    table = spark.createDataFrame(rows, "id bigint, text string, label double")
    model = train(table.filter("id < 400"))
    tested = table.filter("id >= 400").withColumnRenamed("id", "doc_id")
    assert all((r.score >= 0.5) == (r.label == 1) for r in score(tested, model).collect())


def test_scores_of_odd_rows_and_without_labels(spark):
    rows = documents(spark, {1: None, 2: "", None: "word"})
    model = train(spark.createDataFrame([], "id bigint, text string, label double"))
    assert [r.score for r in score(rows, model).collect()] == [0.5, 0.5, 0.5]
    assert score(rows, model).columns == ["extra", "doc_id", "text", "score"]


def test_exact_and_edited_copies_of_items_are_found(spark):
    items = {k: prose(k, 30) for k in range(5)}
    texts = {100 + k: " ".join(prose(k + 50, 200)) for k in range(20)}
    texts |= {k: " ".join(prose(k + 70, 80) + items[k] + prose(k + 90, 80)) for k in range(4)}
    edited = items[4][:9] + ["other"] + items[4][10:17] + items[4][18:]
    texts |= {4: " ".join(edited).upper(), 5: None, 6: "", 7: "two words"}
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(8, None), (9, "two words")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(k, k) for k in range(5)}
    assert all(found[k, k] == 1 for k in range(4)) and 0.8 < found[4, 4] < 1
    assert contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_copies_with_every_fifth_word_replaced_are_found(spark):
    # Edited copies made up for the test; each begins its replacements at another word.
    items = {k: prose(k, 15 + k) for k in range(30)}
    texts = {k: " ".join(prose(k + 50, 40) + ["other" if at % 5 == k % 5 else w for at, w in enumerate(words)] + prose(k + 90, 40)) for k, words in items.items()}
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(documents(spark, texts), benchmark).collect()}
    assert found == {(k, k) for k in items}


def test_common_phrases_do_not_hide_edited_copies(spark):
    # The item consists of phrases that many documents have; the edited copy is made up for the test.
    item = prose(1, 30)
    texts = {k: " ".join(item[k % 10 * 3 : k % 10 * 3 + 4] + prose(k + 50, 20)) for k in range(1200)}
    texts[5000] = " ".join("other" if at % 5 == 4 else w for at, w in enumerate(item))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert [r.doc_id for r in contaminated(documents(spark, texts), benchmark).collect()] == [5000]


def test_a_phrase_of_a_short_item_is_no_copy(spark):
    # Questions and documents are made up for the test.
    benchmark = spark.createDataFrame([(1, "What is the capital of Freedonia?"), (2, "Which of these ten rivers flows through the old town?")], "item_id bigint, text string")
    texts = {
        1: "Nobody knows what is the best way to cook rice.",
        2: "They asked: what is the capital of Sylvania?",
        3: "They asked: what is the capital of Freedonia? Nobody knew.",
        4: "Tell me which of these ten hats you like.",
        5: "Quiz: which of these ten streams flows through the old town?",
    }
    found = contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (5, 2)}


def _odd_texts():
    pick = random.Random(1)
    texts = ["", " ", "  a  b \n\n\tc", "漢字 x", "a" * 500, "\0x", "é" * 70 + " " * 40, "🙂" * 60]
    return texts + ["".join(pick.choice("abthe \né漢.") for _ in range(pick.randrange(150))) for _ in range(300)]


def test_merges_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    ours = [np.frombuffer(x, dtype=np.int32).tolist() for x in Pieces(read_model()).encode(_odd_texts())]
    assert ours == library.encode(_odd_texts())


def test_best_paths_score_as_high_as_the_library():
    proto = sentencepiece_model_pb2.ModelProto.FromString(read_model())
    proto.trainer_spec.model_type = 1  # the same pieces as a unigram model, with invented scores
    pick = random.Random(5)
    for piece in proto.pieces:
        piece.score = -5 - 10 * pick.random() if piece.type == 1 else 0
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    scores = np.array([p.score for p in proto.pieces])
    ours = [np.frombuffer(x, dtype=np.int32) for x in Pieces(proto.SerializeToString()).encode(_odd_texts())]
    theirs = library.encode(_odd_texts())
    # Paths of equal score may differ in the order of their pieces.
    assert np.allclose([scores[x].sum() for x in ours], [scores[np.array(x, dtype=int)].sum() for x in theirs], rtol=1e-5)
    assert sum(a.tolist() == b for a, b in zip(ours, theirs, strict=True)) > 0.95 * len(ours)


def test_texts_survive_the_round_trip(spark):
    texts = dict(enumerate(_odd_texts())) | {999: None}
    coded = decode(encode(documents(spark, texts), read_model()), read_model())
    assert {r.doc_id: r.decoded for r in coded.collect()} == texts | {999: ""}
