"""Tests for the corpus operator CLI."""

from billfold.llm import __main__ as command


def test_save_option_writes_parquet(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    command.main(["nearest_vectors", small_dir, "--save", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 50
