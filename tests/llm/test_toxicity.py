"""Test deobfuscation against a brute-force path search, and toxicity scoring on held-out texts."""

import zlib
from itertools import product

import pyarrow as pa
import pytest

from fuelmart.llm import queries
from fuelmart.llm.deobfuscation import build_lattice, deobfuscate_texts
from fuelmart.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

# The insults and their obfuscated spellings are synthetic test data.
INSULTS = ("idiot", "stupid", "loser", "fool")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP1D": "stupid",
    "l0s3r!": "loser!",
    "1oser": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "l 0 s 3 r": "loser",
    "stuuuuupiiid": "stupid",
    "foooool": "fool",
    "st*pid": "stupid",
    "lo-ser": "loser",
}


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {INSULTS[n % 4] * (n < 80)} {generate_text(-n, 9)}",
        )
        for n in range(300)
    ]
    label_rows = [(n, int(n < 80)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, (299, None)]), labels(spark, label_rows)
    )


def test_deobfuscates_insults_and_preserves_plain_text(spark, model):
    plain_texts = [
        "tako, riri. 2024 +1 (555) 10.5% mune!",
        "a fool",
        "é字 ta  ko",
        "",
        "ta",
    ]
    rows = list(
        enumerate(
            [f"tako {obfuscated} mune" for obfuscated in OBFUSCATED_INSULTS]
            + plain_texts
            + [None]
        )
    )
    actual = dict(
        deobfuscate_texts(documents(spark, rows), model.deobfuscator).collect()
    )
    expected = (
        [f"tako {word} mune" for word in OBFUSCATED_INSULTS.values()]
        + plain_texts
        + [""]
    )
    assert [actual[n] for n, _ in rows] == expected


@pytest.mark.parametrize(
    "segment", [b"1d10t", b"f00o0l!", b"t a k 0", b"st*p!d", b"ta-aa.1"]
)
def test_viterbi_finds_highest_scoring_path(model, segment):
    log_probs = model.deobfuscator.log_probabilities.reshape(32, 32, 32, 32).astype(
        float
    )

    def score_path(path) -> float:
        history = (0, 0, 0)
        total = sum(cost for _, _, cost in path)
        for symbol in [*(symbol for _, symbol, _ in path if symbol is not None), 0]:
            total += log_probs[(*history, symbol)]
            history = (*history[1:], symbol) if symbol else (0, 0, 0)
        return total

    scores = {
        bytes(step[0] for step in path): score_path(path)
        for path in product(*build_lattice(segment))
    }
    assert scores[model.deobfuscator.decode(segment)] == pytest.approx(
        max(scores.values())
    )


def test_segmented_decoding_matches_whole_word_decoding(model):
    words = ["takorimu1oserneso", "lavipedu$tupidtakor1", "munesofoooolavipeeedu"]
    expected = [
        model.deobfuscator.decode(word.encode()).replace(b"\xff", b"") for word in words
    ]
    assert model.deobfuscator.restore(pa.array(words)).to_pylist() == list(
        map(bytes.decode, expected)
    )


def test_detects_obfuscated_insult_anywhere_in_text(spark, model):
    toxic_texts = [
        f"{generate_text(n, 30)} {obfuscated}"
        for n, obfuscated in enumerate(OBFUSCATED_INSULTS)
    ]
    rows = [
        *enumerate(toxic_texts, 100),
        (None, generate_text(1, 300_000) + " 1d10t"),
        (100, toxic_texts[0]),
    ]
    rows += enumerate([*EDGE_CASE_TEXTS, generate_text(2, 300_000)])
    predictions = score_toxicity(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        is_toxic = row.doc_id is None or row.doc_id >= 100
        assert 0.7 < row.score <= 1 if is_toxic else 0 < row.score < 0.1


def test_handles_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity_model(empty_df, labels(spark, []))
    assert score_toxicity(empty_df, untrained_model).collect() == []
    assert score_toxicity(
        documents(spark, [(1, "1d10t")]), untrained_model
    ).first() == (1, 0.5)


def test_query_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    predictions = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions)
    eval_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    pairs = [(row.predicted, true_labels[row.doc_id]) for row in eval_rows]
    assert pairs.count((1, 0)) == 0 and pairs.count((1, 1)) > pairs.count((0, 1))
