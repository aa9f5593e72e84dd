"""Tests for reading and unpacking ZIP downloads. The corrupt and malicious archives are synthetic."""

import hashlib
import io
import random
import zipfile
from datetime import date
from pathlib import Path

import pytest

from loantide.plans import ingest
from loantide.scope import Period
from tests.support import collect_sorted_rows, write_files, make_zip

VALID_ARCHIVE = make_zip(
    ("a.txt", "first\n"), ("b.txt", "checked\n"), method=zipfile.ZIP_STORED
)
BAD_CHECKSUM_ARCHIVE = VALID_ARCHIVE.replace(b"checked", b"chocked")
CORRUPT_ARCHIVES = [
    b"",
    b"<html>Not found</html>",
    VALID_ARCHIVE[:-9],
    VALID_ARCHIVE[20:],
    BAD_CHECKSUM_ARCHIVE,
]


def write_downloads(tmp_path, payloads, file_name="20140101.gkg.csv.zip"):
    files = {
        f"archive_id={archive_id}/{file_name}": payload
        for archive_id, payload in enumerate(payloads)
    }
    return write_files(tmp_path / "down loads", files)


def read_folder_contents(directory):
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    members = (path for path in files if path.parent.name != "_receipts")
    return {str(path.relative_to(directory)): path.read_bytes() for path in members}


def test_unpacking_reports_every_archive_and_is_idempotent(spark, tmp_path):
    download_dir = write_downloads(
        tmp_path, [*CORRUPT_ARCHIVES, make_zip(), VALID_ARCHIVE, VALID_ARCHIVE]
    )
    target_dir = tmp_path / "target"
    report = collect_sorted_rows(
        ingest.unpack_news(spark, download_dir, str(target_dir)).drop("reused")
    )
    assert [row[2] for row in report] == ["failed"] * 5 + ["empty"] + ["ok"] * 4
    for *_, byte_count, sha256, file_path, _ in report[6:]:
        content = Path(file_path.removeprefix("file:")).read_bytes()
        assert (byte_count, sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )

    unpacked = read_folder_contents(target_dir)
    assert sorted(unpacked) == ["6-0/a.txt", "6-1/b.txt", "7-0/a.txt", "7-1/b.txt"]
    (target_dir / "7-1/b.txt").unlink()
    original_inode = (target_dir / "6-0/a.txt").stat().st_ino
    rerun_df = ingest.unpack_news(spark, download_dir, str(target_dir))
    assert collect_sorted_rows(rerun_df.drop("reused")) == report
    assert collect_sorted_rows(rerun_df.filter("reused"), "archive_id") == [(6,), (6,)]
    assert (
        read_folder_contents(target_dir) == unpacked
        and (target_dir / "6-0/a.txt").stat().st_ino == original_inode
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_unpacking_prevents_path_traversal_and_name_collisions(spark, tmp_path):
    names = [
        "../../out.txt",
        "/abs/out.txt",
        "twice",
        "twice",
        "x/..",
        "c:\\..\\y",
        "n" * 300,
    ]
    download_dir = write_downloads(
        tmp_path, [make_zip(*((name, str(i)) for i, name in enumerate(names)))]
    )
    ingest.unpack_news(spark, download_dir, str(tmp_path / "deep/target"))
    unpacked = read_folder_contents(tmp_path / "deep/target")
    assert sorted(unpacked.values()) == [str(i).encode() for i in range(len(names))]
    assert len(read_folder_contents(tmp_path)) == len(unpacked) + 1


def test_unpacking_filters_archives_by_name_and_period(spark, tmp_path):
    names = [
        "20140101.gkg.csv",
        "20140102.gkg.csv",
        "20140101.gkgcounts.csv",
        "cohort_b_2.csv",
    ]
    download_dir = write_files(
        tmp_path / "flat", {f"{name}.zip": make_zip((name, "x")) for name in names}
    )
    one_day = Period(date(2014, 1, 1), date(2014, 1, 1))
    news = ingest.unpack_news(spark, download_dir, str(tmp_path / "news"), one_day)
    assert collect_sorted_rows(news, "file_date", "member_name") == [
        (one_day.first, names[0])
    ]
    loans = ingest.unpack_loans(spark, download_dir, str(tmp_path / "loans"))
    assert collect_sorted_rows(loans, "cohort", "member_name") == [("b", names[3])]
