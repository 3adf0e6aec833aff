"""Legacy file layouts read into the table schemas. File contents are made up for the tests."""

import os

from intentarena.sources import files, stored


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_dataset_csv(spark, scratch):
    _write(f"{scratch}/dataset/1/20260301120000123456.csv", 'intent_type,text\r\nA,"x, y"\r\nA,"say ""hi""\nnext"\r\nonly\r\nB,z,extra\r\nA,"x, y"\r\n')
    rows = files.read_dataset_files(spark, f"{scratch}/dataset/*/*.csv").orderBy("line_no").collect()
    assert [(r.intent_type, r.text) for r in rows] == [("A", "x, y"), ("A", 'say "hi"\nnext'), ("only", None), ("B", "z"), ("A", "x, y")]
    assert len({r.sample_id for r in rows}) == 5
    assert rows[0].generated_at is not None


def test_result_and_cost_files(spark, scratch):
    _write(f"{scratch}/verify_dataset/0.9/m1/result.csv", "model,text,predict_intent,groundtruth_intent\nm1,hello,A,A\nm1,a, b,A,B")
    _write(f"{scratch}/verify_dataset/0.9/m1/cost.csv", "h\r\nm1,1,1e-06,2.5,0.0000025,1,1e-06,10,0.00001,1.0\r\n\r\n===== AGGREGATE =====\r\ntotal_cost_usd,0.5\r\nbad line\r\ntotal_cost_usd,0.7\r\nx,abc\r\n")
    res = files.read_result_files(spark, f"{scratch}/verify_dataset/*/*/result.csv")
    loaded = {r.text: r.malformed for r in stored.stored_predictions_load(res).collect()}
    assert loaded == {"hello": False, "a": True}
    parsed = stored.cost_report_parse(files.read_ledger_files(spark, f"{scratch}/verify_dataset/*/*/cost.csv")).collect()
    assert [(r.run_tag, r.model, r.metric, r.value) for r in parsed] == [("0.9", "m1", "total_cost_usd", 0.7)]


def test_dataset_csv_round_trip_on_whole_table(spark, scratch, data_root):
    from intentarena.operators import dataset
    from intentarena.sources import store
    from intentarena.sources.tables import read_table

    samples = read_table(spark, f"{data_root}/odd", "intent_samples").dropDuplicates(["sample_id"])
    rows = samples.select("intent_type", "text", "sample_id")
    store.write_table(rows, f"{scratch}/dataset/1", fmt="csv")
    back = files.read_dataset_files(spark, f"{scratch}/dataset/*/*.csv")
    # CSV does not tell an empty field from a missing one; both read back as null.
    def norm(r):
        return tuple(v if v else None for v in r)

    def key(r):
        return tuple((v is None, v or "") for v in r)

    want = sorted((norm((r.intent_type, r.text)) for r in rows.collect()), key=key)
    got = sorted((norm((r.intent_type, r.text)) for r in back.collect()), key=key)
    assert got == want
    assert back.count() == rows.count()
    assert dataset.clean_dataset(back).count() == dataset.clean_dataset(samples).count()
