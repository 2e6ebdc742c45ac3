"""A catalogue delivered as ';'-separated text files gives the same stage-one log as Parquet."""

import os
import tempfile

from catalogue_fixture import columns
from compare import assert_same, data_dir
from tenderlog import preset
from tenderlog.plans import stage_one
from tenderlog.sources.catalogue import list_catalogue, load_catalogue, read_case_ids, read_csv_table


def _write_csv(pdf, path):
    pdf.to_csv(path, sep=";", index=False, na_rep="", date_format="%Y-%m-%d %H:%M:%S")


def test_csv_catalogue_round_trip(spark):
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="csv-catalogue-")
    for t in preset.EVENT_TABLES:
        pdf = spark.read.parquet(os.path.join(src, f"{t}.parquet")).toPandas()
        _write_csv(pdf, os.path.join(folder, f"{t}.csv"))
    # Made-up junk that discovery must skip.
    with open(os.path.join(folder, "._tender_notices.csv"), "wb") as f:
        f.write(b"\x00\x05junk")
    with open(os.path.join(folder, "README.txt"), "w") as f:
        f.write("not a table")
    assert sorted(list_catalogue(spark, folder)) == sorted(preset.EVENT_TABLES)

    from_csv = stage_one.log_parts_of_tables(load_catalogue(spark, folder, fmt="csv")).log
    from_parquet = stage_one.log_parts_of_tables(load_catalogue(spark, src)).log
    assert_same(from_csv, from_parquet.toPandas())


def test_csv_reader_keeps_quoted_text_and_maps_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-table-")
    path = os.path.join(folder, "awards.csv")
    # Made-up rows: a quoted field with the separator, a doubled quote and a
    # line break; leading zeros; null tokens; an unparseable number.  One
    # line-end style per file, as the reader detects it from the first line.
    with open(path, "w", newline="") as f:
        f.write("cig;id_aggiudicazione;criterio_aggiudicazione;ribasso_aggiudicazione\r\n")
        f.write('000A1;7;"PREZZO; PIU\' BASSO ""A""\nSECONDA RIGA";12.5\r\n')
        f.write("000A2;NA;  spazi  ;n/a\r\n")
        f.write("000A3;x;NULL;abc\r\n")
    rows = {r.cig: r for r in read_csv_table(spark, path).collect()}
    assert rows["000A1"].criterio_aggiudicazione == 'PREZZO; PIU\' BASSO "A"\nSECONDA RIGA'
    assert rows["000A1"].id_aggiudicazione == 7 and rows["000A1"].ribasso_aggiudicazione == 12.5
    assert rows["000A2"].id_aggiudicazione is None and rows["000A2"].criterio_aggiudicazione == "  spazi  "
    assert rows["000A3"].id_aggiudicazione is None and rows["000A3"].criterio_aggiudicazione is None
    assert columns("awards")[0] == "cig"


def test_read_case_ids_keeps_repeats_and_text(spark):
    folder = tempfile.mkdtemp(prefix="ids-")
    path = os.path.join(folder, "ted.csv")
    with open(path, "w") as f:
        f.write("cig_ted,ted_doc\n0A1B,1\n0A1B,2\n 0a1b,3\n")
    ids = [r.cig_ted for r in read_case_ids(spark, path).collect()]
    assert sorted(ids) == sorted(["0A1B", "0A1B", " 0a1b"])
