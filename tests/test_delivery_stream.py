"""A watched folder in which files and drops arrive out of order. File contents are made up for the tests."""

import datetime as dt

from test_daily_run import FILES, LATER, lines
from ledgerline.plans.pipeline import load_detail_layer
from ledgerline.schemas import DETAIL_TABLES
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.deliveries import LIST_NAME, DeliveryStream, load_history, run_delivery_stream


def test_drops_load_in_order_once_their_files_are_complete(spark, tmp_path):
    watched, files = tmp_path / "watched", FILES | LATER
    watched.mkdir()

    def land(path, texts):
        (watched / path).parent.mkdir(parents=True, exist_ok=True)
        (watched / path).write_text("\n".join(texts))

    def finish(drop, before):
        land(f"{drop}/{LIST_NAME}", [before, *(p.removeprefix(f"{drop}/") for p in files if p.startswith(drop))])

    def loaded():
        state = DeliveryStream(Warehouse(spark, str(tmp_path / "warehouse")))
        run_delivery_stream(spark, str(watched), state, str(tmp_path / "checkpoint"))
        return state.wh, [d["drop"] for d in state.wh.manifest()["published"]]
    first, *rest = FILES
    for path in [*LATER, *rest]:
        land(path, files[path])
    land(f"{first}.part", files[first][:2])
    finish("20180106", "20180105")
    finish("20180105", "20180103")
    finish("20180103", "")
    assert loaded()[1] == []
    land(first, files[first])
    wh, drops = loaded()
    assert drops == ["2018-01-03", "2018-01-05", "2018-01-06"]
    assert loaded()[1] == drops
    batch = Warehouse(spark)
    load_detail_layer(batch, lines(spark, files))
    for spec in DETAIL_TABLES:
        assert sorted(map(str, wh.read(spec).collect())) == sorted(map(str, batch.read(spec).collect()))
    history = {(r.drop_date, r.table_name): tuple(r[2:]) for r in load_history(wh).collect()}
    assert len(history) == 18
    assert [history[dt.date(2018, 1, n), "ft_posting_f"] for n in (3, 5, 6)] == [("SUCCES", 2, 2), ("SUCCES", 1, 1), ("FAILURE", 1, 1)]
    assert history[dt.date(2018, 1, 5), "ft_balance_f"] == ("SUCCES", 1, 2)
