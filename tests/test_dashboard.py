"""The dashboard applies one selection to every panel but the novelty ones."""

from tapestry.plans.dashboard import dashboard_refresh
from tapestry.plans.market_reports import filter_market, new_leagues
from tapestry.plans.trade_reports import filter_settlements

from .conftest import landing

PANELS = {"team_volume", "player_volume", "concentration", "top_k_share", "run_rate", "new_leagues", "recent_settlements", "contract_vwap"}


def test_selection_reaches_the_panels(spark):
    source, chosen = landing("sf0.001"), {"start": "2026-06-01", "end": "2026-06-28", "leagues": ["MLB", "PGA"]}
    found = {(r.panel, r.item, r.metric): r.value for r in dashboard_refresh(spark, source, **chosen).collect()}
    assert PANELS <= {panel for panel, _, _ in found}
    rows = filter_market(spark, source, **chosen).collect()
    assert 0 < len(rows) and {r.league_raw for r in rows} == {"MLB", "PGA"}
    assert min(r.business_date for r in rows).isoformat() >= "2026-06-01" and max(r.business_date for r in rows).isoformat() <= "2026-06-28"
    volume = sum(r.trade_volume for r in rows)
    assert found["market_kpis", "", "contracts"] == volume
    traded = [r for r in rows if r.trade_volume > 0]
    assert found["concentration", str(len(traded)), "cum_share"] == 1.0
    for kind in ("team", "player"):
        labelled = sum(r.trade_volume for r in traded if r.outcome_kind == kind)
        assert sum(v for (panel, _, _), v in found.items() if panel == f"{kind}_volume") == labelled
    settled = filter_settlements(spark, source, **chosen).count()
    assert found["settlement_kpis", "", "settled"] == settled
    assert len({item for panel, item, _ in found if panel == "new_leagues"}) == new_leagues(spark, source).count()
