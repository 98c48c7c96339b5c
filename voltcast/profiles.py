"""Forecast profiles: named parameter sets of the model and its features.

A profile fixes the degree-day bases, seasonal lags, Fourier order, changepoint prior
and regressor priors. Two are shipped: '7j' (7-day horizon, uses the school holiday
share) and '30j' (30-day horizon).
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Profile:
    name: str
    horizon: int
    changepoint_prior_scale: float
    fourier_yearly: int
    base_hdd_min: float
    base_cdd_max: float
    base_hdd_mean: float
    base_cdd_mean: float
    prior_hdd_min: float
    prior_cdd_max: float
    prior_hdd_mean: float
    prior_cdd_mean: float
    prior_lag: float
    prior_vac: float | None
    lag_winter: int
    lag_summer: int
    use_school_holidays: bool

    @property
    def regressors(self) -> tuple[str, ...]:
        base = ("HDD", "CDD", "HDD_mean", "CDD_mean", "lag_hiver", "lag_ete")
        return base + ("pct_vac",) if self.use_school_holidays else base

    def prior_scales(self) -> dict[str, float]:
        out = {"HDD": self.prior_hdd_min, "CDD": self.prior_cdd_max,
               "HDD_mean": self.prior_hdd_mean, "CDD_mean": self.prior_cdd_mean,
               "lag_hiver": self.prior_lag, "lag_ete": self.prior_lag}
        if self.use_school_holidays:
            out["pct_vac"] = self.prior_vac
        return out

    def replace(self, **changes) -> "Profile":
        return dataclasses.replace(self, **changes)


# The two shipped profiles, with their tuned parameters.
PROFILE_7J = Profile(
    name="7j", horizon=7, changepoint_prior_scale=0.2, fourier_yearly=11,
    base_hdd_min=4, base_cdd_max=32, base_hdd_mean=15, base_cdd_mean=19,
    prior_hdd_min=2.4, prior_cdd_max=2.9, prior_hdd_mean=1.5, prior_cdd_mean=1.5,
    prior_lag=1.0, prior_vac=1.3, lag_winter=4, lag_summer=2, use_school_holidays=True)
PROFILE_30J = Profile(
    name="30j", horizon=30, changepoint_prior_scale=0.01, fourier_yearly=7,
    base_hdd_min=7, base_cdd_max=30, base_hdd_mean=15, base_cdd_mean=18,
    prior_hdd_min=0.4, prior_cdd_max=1.7, prior_hdd_mean=1.0, prior_cdd_mean=2.5,
    prior_lag=1.0, prior_vac=None, lag_winter=4, lag_summer=1, use_school_holidays=False)

PROFILES = {p.name: p for p in (PROFILE_7J, PROFILE_30J)}
DEFAULT_PROFILES = ("7j", "30j")
ALL_REGRESSORS = ("HDD", "CDD", "HDD_mean", "CDD_mean", "lag_hiver", "lag_ete", "pct_vac")
# Largest seasonal lag any profile may use, in rows.
MAX_LAG = 4


def get_profile(p) -> Profile:
    """Resolve a profile or profile name; an unknown name is an error."""
    if isinstance(p, Profile):
        return p
    if p not in PROFILES:
        raise ValueError(f"unknown profile {p!r}; expected one of {sorted(PROFILES)}")
    return PROFILES[p]


def resolve(profiles: Iterable) -> list[Profile]:
    out = [get_profile(p) for p in profiles]
    for p in out:
        if not 1 <= p.lag_winter <= MAX_LAG or not 1 <= p.lag_summer <= MAX_LAG:
            raise ValueError(f"profile {p.name}: lags must lie in 1..{MAX_LAG}")
    return out


def profile_struct(p: Profile) -> Column:
    """The profile's parameters as a struct literal, used to fan rows out per profile."""
    return F.struct(
        F.lit(p.name).alias("profile"),
        F.lit(float(p.base_hdd_min)).alias("base_hdd_min"),
        F.lit(float(p.base_cdd_max)).alias("base_cdd_max"),
        F.lit(float(p.base_hdd_mean)).alias("base_hdd_mean"),
        F.lit(float(p.base_cdd_mean)).alias("base_cdd_mean"),
        F.lit(p.lag_winter).alias("lag_winter"),
        F.lit(p.lag_summer).alias("lag_summer"),
        F.lit(p.use_school_holidays).alias("use_school_holidays"),
        F.lit(p.horizon).alias("horizon"),
        F.lit(p.fourier_yearly).alias("fourier_yearly"))


def explode_profiles(profiles: Iterable) -> Column:
    """A generator giving each input row once per profile, without a join."""
    return F.explode(F.array(*[profile_struct(p) for p in resolve(profiles)]))
