"""Tests for the block-wise separator scan, using files with known document lengths."""

import numpy as np
import pytest

from tillguard.llm import token_counts
from tillguard.llm.token_counts import document_token_counts

SEPARATOR = 2
# Each file's document lengths, and whether the last document ends with a separator.
FILES = {
    "a.bin": ([3, 0, 0, 500, 6, 7, 1], True),
    "b c%.bin": ([0, 13, 40], False),
    "d.bin": ([29], False),
    "e.bin": ([], True),
}


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "seekable"),
    [("<u2", 7, True), ("<u4", 1000, True), ("<u2", 1, False)],
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, block_tokens, seekable
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_SPAN", 4)
    if not seekable:
        monkeypatch.setattr(token_counts, "_SEEKABLE", {})
    expected = []
    for name, (lengths, has_trailing_separator) in FILES.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            terminated = has_trailing_separator or ordinal < len(lengths) - 1
            expected.append((name, ordinal, len(tokens), length, terminated))
            # A misaligned read would mistake this token ID for the separator.
            tokens += [SEPARATOR << 8] * length + [SEPARATOR] * terminated
        np.array(tokens, dtype).tofile(tmp_path / name)
    actual = document_token_counts(
        spark, str(tmp_path), SEPARATOR, dtype, block_tokens
    ).collect()
    assert (
        sorted((file.rpartition("/")[2], *rest) for file, *rest in actual) == expected
    )


def test_splits_files_over_max_length_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./in", tmp_path.as_uri()
    )
    # Cover exactly four blocks, four blocks plus a few tokens, four and a half blocks, and less than one block.
    n_documents = {"a.bin": 40, "b,[1].bin": 41, "c.bin": 45, "d.bin": 3}
    for name, n in n_documents.items():
        np.array(([7] * 10 + [SEPARATOR]) * n, "<u2").tofile(tmp_path / name)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 500)
    try:
        actual = document_token_counts(
            spark, "viewfs://tokens/in", SEPARATOR, block_tokens=110
        ).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    expected = [
        (name, ordinal, 11 * ordinal, 10, True)
        for name, n in n_documents.items()
        for ordinal in range(n)
    ]
    assert (
        sorted((file.rpartition("/")[2], *rest) for file, *rest in actual) == expected
    )


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert document_token_counts(spark, str(tmp_path), SEPARATOR).collect() == []


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(Exception, match="ends inside a token"):
        document_token_counts(spark, str(tmp_path), SEPARATOR).collect()
