"""What the jobs return for a folder of tables: columns, types, and values that follow from each document alone."""

from hashlib import sha256
from zlib import crc32

from conftest import data_dir
from orderlife.llm import jobs

FOLDER = "sf0.001"


def test_columns_and_types(spark):
    expected = {
        jobs.score_quality: "doc_id bigint, held_out boolean, score double, predicted int",
        jobs.shard_documents: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
        jobs.pack_by_histogram: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    }
    for job, columns in expected.items():
        assert ", ".join(" ".join(c) for c in job(spark, data_dir(FOLDER)).dtypes) == columns


def test_classifiers_hold_out_by_the_id_alone(spark):
    for job, parts, part, least in ((jobs.score_quality, 4, 2, 0.7), (jobs.score_toxicity, 5, 0, 0.5)):
        rows = job(spark, data_dir(FOLDER)).collect()
        assert len(rows) == 200
        for row in rows:
            assert row.held_out == (crc32(str(row.doc_id).encode()) % parts == part)
            assert 0 <= row.score <= 1 and row.predicted == int(row.score >= least)


def test_fingerprints_and_checksums_are_hexadecimal(spark):
    for row in jobs.group_near_duplicates(spark, data_dir(FOLDER)).collect():
        assert len(row.fingerprint) == 16 and set(row.fingerprint) <= set("0123456789abcdef") and row.component_id <= row.doc_id
    for row in jobs.align_tokenizers(spark, data_dir(FOLDER)).collect():
        assert len(row.groups_sha256) == (len(sha256().hexdigest()) if row.n_groups else 0)
