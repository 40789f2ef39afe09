from collections import Counter

import corpus_pipeline
from blockgauge.llm.tables import DOCUMENT_COLUMNS
from tests.llm.texts import make_documents_df, generate_prose, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_passage = generate_prose(100, 36)
    single_line = generate_prose(101, 300, per_line=300)
    texts = {n: generate_prose(n, 150) for n in range(10)}
    texts |= {
        10: None,
        11: "",
        12: "spam " * 200,
        13: texts[0],
        14: generate_prose(14, 40_000),
    }
    texts |= {
        15: f"{shared_passage}\n{generate_prose(15, 90)}",
        16: f"{generate_prose(16, 90)}\n{shared_passage}",
    }
    texts |= {17: single_line, 18: f"{single_line} more", None: generate_prose(19, 150)}
    rows = [(n, text, None, None if n == 14 else "web") for n, text in texts.items()]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, rows[1]]))
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs_df.columns == DOCUMENT_COLUMNS
        outputs.append(docs_df.collect())

    filtered, trimmed, deduplicated, mixed, _ = (
        Counter(row.doc_id for row in output) for output in outputs
    )
    assert Counter(texts.keys()) - filtered == Counter([10, 11, 12])
    assert filtered - trimmed == Counter([13])
    assert [(r.text, r.n_chars) for r in outputs[1] if r.doc_id == 16] == [
        (generate_prose(16, 90), len(generate_prose(16, 90)))
    ]
    assert trimmed - deduplicated == Counter([1, 18])
    assert all(mixed[n] == 2 for n in deduplicated if n != 14) and mixed[14] in (1, 2)
    packed_tokens = Counter()
    for piece in outputs[-1]:
        assert len(piece.ids) == 4 * piece.length
        packed_tokens[piece.doc_id] += piece.length
    assert all(
        packed_tokens[p.doc_id] == mixed[p.doc_id] * p.doc_tokens for p in outputs[-1]
    )
    assert packed_tokens.keys() == mixed.keys()


def test_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
