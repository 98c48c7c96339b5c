"""Additive trend + seasonality + holiday + regressor model, fitted per series and profile.

``y(t) = k t + m + sum_j delta_j max(t - s_j, 0) + X(t) beta + noise``, with ``y`` scaled by
its largest absolute training value, ``t`` running from 0 to 1 over the training span,
Fourier terms for the yearly and weekly cycles, one indicator per public holiday, and
standardised weather and calendar regressors. The fit is the maximum a posteriori
estimate under Gaussian priors on k, m and beta, Laplace priors on the trend changes and
a half-normal prior on the noise scale (Taylor & Letham, Forecasting at Scale, 2018).

The design matrix is built with Spark column expressions; only the small per-series
solve runs in NumPy, inside ``applyInPandas`` tasks keyed by series and profile.
"""
