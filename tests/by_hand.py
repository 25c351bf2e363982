"""Naive reference implementations of the statistics and models, written from their definitions."""

import math

import numpy as np

from rainshed.weather import VARIABLES
from tests.support import read_table_rows


def autocovariance(x: np.ndarray, lag: int) -> float:
    z = x - x.mean()
    return float(z[lag:] @ z[: len(z) - lag]) / len(z)


def partial_autocorrelation(x: np.ndarray, order: int) -> float:
    if order == 0:
        return 1.0
    gamma = np.array([autocovariance(x, k) for k in range(order + 1)])
    lags = np.arange(order)
    return np.linalg.solve(gamma[abs(lags[:, None] - lags)], gamma[1:])[-1]


def kpss(x: np.ndarray) -> tuple[int, float]:
    n = len(x)
    pilot_lags = range(1, int(n ** (2 / 9)) + 1)
    s0 = autocovariance(x, 0) + 2 * sum(autocovariance(x, k) for k in pilot_lags)
    s1 = 2 * sum(k * autocovariance(x, k) for k in pilot_lags)
    lag = min(n - 1, int(1.1447 * (n * (s1 / s0) ** 2) ** (1 / 3)))
    weighted_sum = sum(
        (1 - k / (lag + 1)) * autocovariance(x, k) for k in range(1, lag + 1)
    )
    return lag, (np.cumsum(x - x.mean()) ** 2).sum() / n**2 / (
        autocovariance(x, 0) + 2 * weighted_sum
    )


def dickey_fuller(x: np.ndarray) -> tuple[int, float] | None:
    n, dx = len(x), np.diff(x)
    if n < 30:
        return None
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit_ols(lags: int, start: int):
        t = np.arange(start, n - 1)
        design = np.column_stack(
            [x[t] - x.mean(), np.ones(len(t)), *(dx[t - k] for k in range(1, lags + 1))]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, dx[t], rcond=1e-12)
        rss = ((dx[t] - design @ coefficients) ** 2).sum()
        if rank < lags + 2 or rss < 1e-18:
            return None
        variance = rss / (len(t) - lags - 2) * (np.linalg.pinv(design)[0] ** 2).sum()
        return len(t) * math.log(rss) + 2 * lags, coefficients[0] / math.sqrt(variance)

    fits = [fit_ols(lags, max_lag) for lags in range(max_lag + 1)]
    if None in fits:
        return None
    best_lag = int(np.argmin([aic for aic, _ in fits]))
    return best_lag, fit_ols(best_lag, best_lag)[1]


def seasonal_ar_prediction(y, t: int, ar: float, seasonal_ar: float) -> float:
    """Return the one-step-ahead autoregressive prediction for row t."""

    def differenced(i):
        return y[i] - y[i - 1] - y[i - 24] + y[i - 25]

    predicted_diff = (
        ar * differenced(t - 1)
        + seasonal_ar * differenced(t - 24)
        - ar * seasonal_ar * differenced(t - 25)
    )
    return predicted_diff + y[t - 1] + y[t - 24] - y[t - 25]


def seasonal_innovations(y, ar, ma, seasonal_ar) -> np.ndarray:
    """Return the innovations after the first 50 rows. The coefficients may be arrays of candidate values."""
    errors = [0 * (ar + ma + seasonal_ar)]
    for t in range(50, len(y)):
        errors.append(
            y[t] - seasonal_ar_prediction(y, t, ar, seasonal_ar) - ma * errors[-1]
        )
    return np.array(errors[1:])


def seasonal_forecast(
    y, ar, ma, seasonal_ar, sigma2, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecasts and the half-widths of their 95% prediction intervals."""

    def extend_series(values, last_error):
        values = list(values)
        for step in range(n_steps):
            values.append(
                seasonal_ar_prediction(values, len(values), ar, seasonal_ar)
                + (0 if step else ma * last_error)
            )
        return np.array(values)

    impulse_response = extend_series([0.0] * 50 + [1.0], 1.0)[50 : 50 + n_steps]
    forecasts = extend_series(y, seasonal_innovations(y, ar, ma, seasonal_ar)[-1])[
        len(y) :
    ]
    return forecasts, 1.959964 * np.sqrt(sigma2 * np.cumsum(impulse_response**2))


def general_order_forecast(
    y, model, n_steps: int, d: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Like `seasonal_forecast`, but for a model with coefficient arrays. Runs the recursion over every row."""

    def multiply(polynomial, coefficients, sign, lag):
        factor = np.zeros(len(coefficients) * lag + 1)
        factor[::lag] = [1, *(sign * coef for coef in coefficients)]
        return np.convolve(polynomial, factor)

    ar_poly = multiply(
        multiply(multiply(multiply([1], [1] * d, -1, 1), [1], -1, 24), model.ar, -1, 1),
        model.seasonal_ar,
        -1,
        24,
    )
    ma_poly = multiply(multiply([1], model.ma, 1, 1), model.seasonal_ma, 1, 24)

    def extend_series(history):
        values = np.append(history, np.zeros(n_steps))
        errors = np.zeros(len(history) + n_steps + len(ma_poly))
        for t in range(len(ar_poly) - 1, len(values)):
            predicted = (
                ma_poly[1:] @ errors[t - np.arange(1, len(ma_poly))]
                - ar_poly[1:] @ values[t - np.arange(1, len(ar_poly))]
            )
            values[t], errors[t] = (
                (values[t], values[t] - predicted)
                if t < len(history)
                else (predicted, 0)
            )
        return values

    impulse_response = extend_series([0.0] * len(ar_poly) + [1.0])[
        len(ar_poly) : len(ar_poly) + n_steps
    ]
    return extend_series(y)[len(y) :], 1.959964 * np.sqrt(
        model.sigma2 * np.cumsum(impulse_response**2)
    )


def load_saved_tensors(data_dir, head: str) -> dict[str, np.ndarray]:
    rows = [
        row for row in read_table_rows(data_dir, "checkpoint_tensors") if row[0] == head
    ]
    latest_epoch = max(row[1] for row in rows)
    return {
        name.removeprefix("_orig_mod."): np.reshape(weights, dims)
        for _, epoch, name, dims, weights in rows
        if epoch == latest_epoch
    }


def step_inputs(pdf) -> np.ndarray:
    """Return the 46 input features for each row of a pandas DataFrame of the variables and their deltas."""
    measurements = pdf[
        [*VARIABLES, *(f"{name}_delta" for name in VARIABLES)]
    ].to_numpy()
    return np.hstack(
        [measurements, np.eye(12)[pdf.ts.dt.month - 1], np.eye(24)[pdf.ts.dt.hour]]
    )


def sigmoid(z):
    return np.exp(-np.logaddexp(0, -z))


def recurrent_output(
    tensors: dict, head: str, x: np.ndarray, elapsed: np.ndarray
) -> np.ndarray:
    """Run a head's forward pass on windows x[window, step, input], in double precision."""
    cell_prefix, decay_layer, decay_bias = (
        ("", "W_decomp", "b_decomp")
        if head == "single"
        else ("cell.", "cell.Wd", "cell.bd")
    )

    def linear(name, v):
        return v @ tensors[f"{name}.weight"].T + tensors[f"{name}.bias"]

    def dense_block(k, v):
        v = linear(f"fc{k}", v)
        v = (v - v.mean(axis=1, keepdims=True)) / np.sqrt(
            v.var(axis=1, keepdims=True) + 1e-5
        )
        v = v * tensors[f"ln{k}.weight"] + tensors[f"ln{k}.bias"]
        return v * np.vectorize(math.erfc)(-v / math.sqrt(2)) / 2

    h = c = np.zeros((len(x), 64))
    for t in range(x.shape[1]):
        short_term = np.tanh(linear(decay_layer, c) + tensors[decay_bias])
        c = c - short_term + short_term / np.log(elapsed[:, t, None] + 2.7183)
        gates = {
            k: linear(f"{cell_prefix}W{k}", x[:, t])
            + linear(f"{cell_prefix}U{k}", h)
            + tensors[f"{cell_prefix}b{k}"]
            for k in ("i", "f", "og", "c")
        }
        c = sigmoid(gates["f"]) * c + sigmoid(gates["i"]) * np.tanh(gates["c"])
        h = sigmoid(gates["og"]) * np.tanh(c)
    if head == "single":
        return linear("fc_out", np.maximum(linear("fc1", h), 0))[:, 0]
    return linear(
        "out",
        dense_block(2, dense_block(1, h)) if head == "regressor" else dense_block(1, h),
    )[:, 0]


def two_part_output(
    data_dir, x: np.ndarray, elapsed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the saved regressor's predicted amounts and the saved classifier's probabilities."""
    amount, logit = (
        recurrent_output(load_saved_tensors(data_dir, head), head, x, elapsed)
        for head in ("regressor", "classifier")
    )
    return amount, sigmoid(logit)


def to_window_arrays(samples) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow table of sequence samples to arrays of inputs and elapsed hours."""
    x = samples["x"].combine_chunks().flatten().flatten().to_numpy().reshape(-1, 24, 46)
    elapsed = (
        samples["elapsed_times"].combine_chunks().flatten().to_numpy().reshape(-1, 24)
    )
    return x.astype(float), elapsed.astype(float)
