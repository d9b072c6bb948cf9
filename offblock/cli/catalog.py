"""Registry of the reports, streams and predefined queries exposed by the CLI."""

from __future__ import annotations

import inspect
from importlib import import_module

from offblock.anomalies import baseline, context
from offblock.model import airport_models, backtest, training
from offblock.quality import warehouse as audits
from offblock.reports import (
    adjusted,
    airlines,
    cancellations,
    delays,
    estimates,
    filters,
    weather,
)
from offblock.sources.feeds import FLIGHTS, WEATHER
from offblock.streaming.anomalies import maintain_verdicts
from offblock.streaming.feeds import (
    maintain_daily_weather,
    maintain_delay_mart,
    stage_flights,
)
from offblock.warehouse.schema import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
)

# Maps report parameter names to the warehouse tables passed in for them.
REPORT_INPUTS = {
    "flights": FACT_FLIGHTS,
    "weather": DIM_WEATHER,
    "airports": DIM_AIRPORT,
    "airlines": DIM_AIRLINE,
    "calendar": DIM_DATE,
}
REPORTS = {
    "delay-overview": delays.delay_overview,
    "delay-histogram": delays.delay_histogram,
    "delay-causes": delays.delay_causes,
    "delay-percentiles": estimates.delay_percentiles,
    "route-performance": delays.route_performance,
    "congestion-profile": delays.congestion_profile,
    "weather-impact": weather.weather_impact,
    "weather-correlation": weather.weather_correlation,
    "weather-sensitivity": weather.weather_sensitivity,
    "weather-gaps": audits.weather_gaps,
    "state-punctuality": weather.state_punctuality,
    "cancellations": cancellations.rate_charts,
    "cancellations-by-airport": cancellations.rates_by_airport,
    "cancellations-by-airline": cancellations.rates_by_airline,
    "airline-performance": airlines.airline_performance,
    "airline-monthly-ranking": airlines.monthly_ranking,
    "adjusted-airline-delay": adjusted.adjusted_airline_delay,
    "affected-aircraft": estimates.affected_aircraft,
    "filter-options": filters.filter_options,
    "anomaly-context": context.anomaly_context,
    "robust-baseline": baseline.robust_baseline,
    "model-coefficients": training.explain_delays,
    "model-backtest": backtest.monthly_backtest,
    "baseline-metrics": backtest.baseline_metrics,
    "airport-weather-models": airport_models.airport_weather_models,
}
# Maps each single-source stream to its start function and its source feed or table.
STREAMS = {
    "flights": (stage_flights, FLIGHTS),
    "delay-mart": (maintain_delay_mart, FLIGHTS),
    "weather": (maintain_daily_weather, WEATHER),
    "anomalies": (maintain_verdicts, FACT_FLIGHTS),
}


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        "data_dir" in signature.parameters
        and signature.return_annotation == "DataFrame"
    )


_PACKAGES = (
    "staging partners warehouse plans quality reports anomalies model streaming".split()
)
QUERIES = {
    f"{package}.{name}": query
    for package in _PACKAGES
    for name, query in inspect.getmembers(
        import_module(f"offblock.{package}.queries"), _is_query
    )
}
