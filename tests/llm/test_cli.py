"""End-to-end tests for the corpus CLI commands, from Parquet input to Parquet output.

The email address, key and chat turns are synthetic.
"""

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from monthloom.llm import cli, queries
from monthloom.llm.vocabulary import resolve_tokenizer_file

TEXTS = [
    "the cat sat down",
    "the cat  sat down",
    "The Cat sat down",
    "jo@example.org",
    "$$ ## $$",
]


@pytest.fixture
def store(tmp_path):
    def write_parquet(**columns):
        path = tmp_path / uuid4().hex
        pq.write_table(pa.table(columns), path)
        return path

    return write_parquet


@pytest.fixture
def docs(store):
    return store(
        doc_id=range(5), text=TEXTS, source=["web", "web", "books", "web", "spam"]
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        output_path = tmp_path / uuid4().hex
        cli.main(list(map(str, [command, input_path, output_path, *options])), spark)
        return output_path

    return run_command


def column(folder, name, order="doc_id"):
    return pq.read_table(folder).sort_by(order)[name].to_pylist()


def test_drop_low_quality_generalizes_to_unlabelled_documents(run, store):
    docs = store(doc_id=range(18), text=[f"{TEXTS[-(n % 2)]} {n}" for n in range(18)])
    labels = store(doc_id=range(16), quality=[1, 0] * 8)
    assert column(run("drop-low-quality", docs, "--labels", labels), "doc_id") == [
        *range(0, 18, 2)
    ]


def test_removes_exact_and_near_duplicates(run, docs):
    assert column(run("drop-copies", docs), "doc_id") == [1, 2, 3, 4]
    assert column(run("drop-near-copies", docs), "doc_id") == [0, 3, 4]


def test_pseudonymize_replaces_only_pii(run, docs, tmp_path):
    (tmp_path / "key").write_text("a key\n")
    texts = column(run("pseudonymize", docs, "--key-file", tmp_path / "key"), "text")
    assert [old for old, new in zip(TEXTS, texts, strict=True) if old != new] == [
        "jo@example.org"
    ]


def test_mix_and_shard_write_sharded_output(run, docs):
    mixed = run(
        "mix", docs, "--weights", "web=1", "books=3", "--volume", 9, "--max-epochs", 2
    )
    assert column(mixed, "doc_id") == [0, 0, 1, 1, 2, 2, 3, 3]
    assert set(column(run("shard", docs, "--shards", 2), "shard")) == {0, 1}


def test_count_tokens_and_encode_decode_round_trip(run, docs):
    vocabulary_args = ["--vocabulary", resolve_tokenizer_file(queries.VOCABULARY_FILE)]
    assert column(run("count-tokens", docs, *vocabulary_args), "n_words") == [
        4,
        4,
        4,
        5,
        6,
    ]
    decoded = run("decode", run("encode", docs, *vocabulary_args), *vocabulary_args)
    assert column(decoded, "decoded") == [text.encode() for text in TEXTS]


def test_search_accepts_separate_query_table(run, store):
    embeddings = store(vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]])
    query_vectors = store(vec_id=[9], embedding=[[0.0, 1.0]])
    output_path = run("search", embeddings, "--queries", query_vectors, "--top", 2)
    assert column(output_path, "vec_id", order="rank") == [2, 3]


def test_format_chats_writes_segments_and_refuses_to_overwrite(spark, run, store):
    turns = store(
        conv_id=[1, 1], turn=[0, 1], role=["user", "assistant"], text=["Hi", "Hello"]
    )
    output_path = run("format-chats", turns)
    (segments,) = column(output_path, "segments", order="part")
    assert [segment["text"] for segment in segments if segment["loss"]] == ["Hello"]
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["format-chats", str(turns), str(output_path)], spark)
