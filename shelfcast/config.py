"""Business thresholds and defaults, kept in one frozen dataclass.

Several areas band the same quantity with different cut-offs (cover of 36/37/38
days for the health snapshot, 7/14/30 days for the stockout report); each keeps
its own named preset so a caller can change one without touching the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    # forecasting
    blend_weight_7d: float = 0.7
    blend_weight_30d: float = 0.3
    rolling_windows: tuple[int, ...] = (7, 30)
    # inventory risk on projected days to stockout (days below each bound)
    stockout_day_bands: tuple[tuple[float, str], ...] = ((7, "CRITICAL"), (14, "HIGH"), (30, "MEDIUM"))
    safety_stock_days: float = 7.0
    # supplier risk score weights and bands (score above each bound)
    weight_disruption: float = 0.5
    weight_delay: float = 0.3
    weight_lead_time: float = 0.2
    supplier_score_bands: tuple[tuple[float, str], ...] = ((0.8, "CRITICAL"), (0.6, "HIGH"), (0.4, "MEDIUM"))
    # master risk-score bands of the supplier report
    master_score_bands: tuple[tuple[float, str], ...] = ((0.8, "CRITICAL"), (0.6, "HIGH"), (0.3, "MEDIUM"))
    disruption_probability_any: float = 0.8
    disruption_probability_none: float = 0.1
    # lead-time risk: (days above, risk)
    lead_time_bands: tuple[tuple[int, float], ...] = ((10, 0.8), (7, 0.5))
    lead_time_risk_default: float = 0.2
    # inventory health snapshot on days of cover
    health_cover_scores: tuple[tuple[float, float], ...] = ((38, 100.0), (37, 75.0), (36, 50.0))
    health_cover_floor_score: float = 25.0
    health_cover_bands: tuple[tuple[float, str], ...] = ((36, "CRITICAL"), (37, "HIGH"), (38, "MEDIUM"))
    # stockout probability feature on days of cover
    feature_cover_probability: tuple[tuple[float, float], ...] = ((36, 0.95), (37, 0.70), (38, 0.40))
    feature_cover_probability_default: float = 0.10
    # stockout report on days of cover
    report_cover_bands: tuple[tuple[float, float, str], ...] = (
        (7, 0.95, "CRITICAL"), (14, 0.70, "HIGH"), (30, 0.40, "MEDIUM"))
    report_cover_default: tuple[float, str] = (0.10, "LOW")
    # replenishment candidates report
    candidate_cover_below: float = 37.0
    candidate_reorder_point: float = 38.0
    candidate_urgent_cover: float = 36.0
    # reorder planning rule
    reorder_lead_time_buffer_days: int = 25
    reorder_multiple: float = 3.0
    dc_buffer_factor: float = 0.3
    recent_demand_days: int = 30
    # decisions
    complexity_threshold: float = 3.0
    history_limit: int = 5
    # business impact
    unit_value: float = 50.0
    carrying_rate: float = 0.25
    # fallback flag and agreement alert
    fallback_flag_pct: float = 10.0
    agreement_alert_rate: float = 0.7
    agreement_trend_days: int = 30
    healthy_success_rate: float = 0.95
    # seasonal forecast
    seasonal_horizon_days: int = 30
    z_80: float = 1.2816
    z_95: float = 1.96
    # boosted ensemble
    holdout_days: int = 28
    ensemble_seasonal_weight: float = 0.6
    ensemble_boosted_weight: float = 0.4
    gbt_max_iter: int = 30
    gbt_max_depth: int = 5
    gbt_max_bins: int = 32
    # decimals used before banding computed scores and days
    band_round_digits: int = 9
    extra: dict = field(default_factory=dict, compare=False, hash=False)


DEFAULT = Params()
