"""CSV exports keep NULL and empty text apart, and loads leave filled tables alone."""

from __future__ import annotations

from mercato.sources import files
from mercato.sources.schemas import SOURCE_TABLES
from mercato.sources.tables import read_source


def test_loaded_tables_equal_originals(spark, odd_dir, tmp_path):
    manifest = []
    for table in SOURCE_TABLES:
        files.write_csv(read_source(spark, odd_dir, table), str(tmp_path / "csv" / table))
        manifest.append(files.ManifestEntry(str(tmp_path / "csv" / table), table))
    target = str(tmp_path / "loaded")
    assert files.load_manifest(spark, manifest, target).count() == len(SOURCE_TABLES)
    for table in SOURCE_TABLES:
        original, loaded = read_source(spark, odd_dir, table), read_source(spark, target, table)
        assert original.exceptAll(loaded).count() == loaded.exceptAll(original).count() == 0, table
    assert files.load_manifest(spark, manifest, target).count() == 0
