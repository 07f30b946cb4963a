"""Experiment configuration: the periods, dataset, target, terms and priors of a forecast."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

import yaml

from fevercast.functions.dates import Period

# Term model and likelihood names used in experiment files.
TERM_MODELS = INDEPENDENT, WALK, SMOOTH, AUTOREGRESSIVE = "iid", "rw1", "rw2", "ar1"
NEGATIVE_BINOMIAL = "nbinomial"
POISSON = "poisson"
ZERO_INFLATED = {
    "zeroinflatednbinomial1": NEGATIVE_BINOMIAL,
    "zeroinflatedpoisson1": POISSON,
}
FAMILIES = (NEGATIVE_BINOMIAL, POISSON, *ZERO_INFLATED)
# Older experiment files and CSV datasets use these shorter column names.
COLUMN_ALIASES = {"year": "iso_year", "date": "week_date"}

_PRIOR = "pc.prec"


@dataclass(frozen=True)
class Term:
    """An additive model term, with one effect per level of a column.

    The effects are independent (``iid``), a first- or second-order random walk (``rw1``, ``rw2``), or a stationary
    first-order autoregression (``ar1``), whose correlation decays with the distance between levels.

    The levels are ``bins`` equal-width bins if set, otherwise the column's integer values. The standard deviation of a
    ``scaled`` random walk is comparable across any number and spacing of levels. A ``cyclic`` walk wraps around.
    """

    name: str
    model: str = SMOOTH
    bins: int | None = None
    scaled: bool = False
    cyclic: bool = False

    def __post_init__(self) -> None:
        if self.model not in TERM_MODELS:
            raise ValueError(
                f"Term {self.name}: the model must be one of {TERM_MODELS}, not {self.model!r}"
            )
        if self.model == AUTOREGRESSIVE and self.cyclic:
            raise ValueError(f"Term {self.name}: an autoregression can't be cyclic")
        if self.bins is not None and self.bins < 1:
            raise ValueError(f"Term {self.name}: needs at least one bin")


@dataclass(frozen=True)
class Experiment:
    """Configuration for one forecast. Without ``series_keys``, the dataset is treated as a single series."""

    name: str
    dataset: str
    train: Period
    test: Period
    features: tuple[Term, ...] = ()
    random_effects: tuple[Term, ...] = ()
    series_keys: tuple[str, ...] = ()
    target: str = "cases"
    exposure: str = "population"
    exposure_unit: float = 100_000
    intercept_precision: float = 1.0
    slope_precision: float = 1.0
    sd_limit: float = 0.5
    sd_limit_probability: float = 0.01
    min_fitted_rows: int = 52
    description: str = ""
    family: str = NEGATIVE_BINOMIAL

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(
                f"The family must be one of {FAMILIES}, not {self.family!r}"
            )
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"An experiment's name becomes part of table names, so {self.name!r} won't do"
            )
        if len({term.name for term in self.terms}) < len(self.terms):
            raise ValueError("A column can be in only one term")
        if (
            min(
                self.exposure_unit,
                self.intercept_precision,
                self.slope_precision,
                self.min_fitted_rows,
            )
            <= 0
        ):
            raise ValueError(
                "The exposure unit, prior precisions and minimum number of rows must be positive"
            )
        if self.sd_limit <= 0 or not 0 < self.sd_limit_probability < 1:
            raise ValueError(
                "The prior needs a positive limit and a probability between 0 and 1"
            )

    @property
    def terms(self) -> tuple[Term, ...]:
        return self.random_effects + self.features

    @property
    def zero_inflated(self) -> bool:
        """Whether the likelihood allows false zeros, i.e. missing counts reported as 0."""
        return self.family in ZERO_INFLATED

    @property
    def overdispersed(self) -> bool:
        """Whether the counts are negative binomial rather than Poisson."""
        return ZERO_INFLATED.get(self.family, self.family) == NEGATIVE_BINOMIAL

    def refuse_false_zeros(self, operation: str) -> None:
        """Raise ``ValueError`` for a zero-inflated likelihood, which only the full per-series fit supports."""
        if self.zero_inflated:
            raise ValueError(
                f"{operation} takes only {NEGATIVE_BINOMIAL} and {POISSON} counts"
            )

    @property
    def period(self) -> Period:
        """The period from the start of training to the end of testing."""
        return Period(self.train.start, self.test.end)

    @property
    def sd_rate(self) -> float:
        """The rate of the exponential prior on each term's standard deviation."""
        return -math.log(self.sd_limit_probability) / self.sd_limit


ExperimentSource = Experiment | str | os.PathLike


def load_experiment(source: ExperimentSource) -> Experiment:
    """Load and validate an experiment file. ``extends`` names a sibling file to inherit missing settings from."""
    if isinstance(source, Experiment):
        return source
    return _load_experiment_file(Path(source).parent, Path(source).name)


def builtin_experiment(name: str) -> Experiment:
    """Load a bundled experiment from ``fevercast/experiments`` by file name, without the extension."""
    return _load_experiment_file(
        resources.files("fevercast") / "experiments", f"{name}.yaml"
    )


def _load_experiment_file(directory: Traversable, file_name: str) -> Experiment:
    try:
        return _parse_experiment(_settings(directory, file_name))
    except KeyError as missing_key:
        raise ValueError(f"{file_name} lacks the setting {missing_key}") from None


def _settings(directory: Traversable, file_name: str) -> dict[str, Any]:
    config = {"name": Path(file_name).stem} | yaml.safe_load(
        (directory / file_name).read_text(encoding="utf-8")
    )
    base_config = _settings(directory, config["extends"]) if "extends" in config else {}
    model_config = config.get("model", {})
    # The likelihood and priors may be set directly under ``model`` or nested under ``model.inla``.
    return (
        base_config
        | config
        | {
            "model": base_config.get("model", {})
            | model_config.get("inla", {})
            | model_config
        }
    )


def _parse_period(entry: Mapping[str, date | str]) -> Period:
    return Period(
        *[
            datetime.fromisoformat(str(entry[key])).date()
            for key in ("start_time", "end_time")
        ]
    )


def _parse_bool(value: bool | str) -> bool:
    """Parse a boolean that may be quoted, so that the string ``'FALSE'`` isn't treated as truthy."""
    if str(value).lower() not in ("true", "false"):
        raise ValueError(f"Expected true or false, not {value!r}")
    return str(value).lower() == "true"


def _parse_term(entry: Mapping[str, Any], bins: int | None = None) -> Term:
    return Term(
        name=COLUMN_ALIASES.get(entry["name"], entry["name"]),
        model=entry["model"],
        bins=bins,
        scaled=_parse_bool(entry.get("scale_model", False)),
        cyclic=_parse_bool(entry.get("cyclic", False)),
    )


def _parse_model_settings(model_config: Mapping[str, Any]) -> dict[str, Any]:
    """Parse the likelihood and prior settings from the ``model`` section."""
    if model_config.get("horizon", 0) != 0:
        raise ValueError(
            "Only horizon 0 is supported: test weeks are predicted from their own observed features"
        )
    fixed_priors = model_config.get("control", {}).get("fixed", {})
    settings = {
        "family": model_config.get("family", NEGATIVE_BINOMIAL),
        "intercept_precision": float(fixed_priors.get("prec.intercept", 1)),
        "slope_precision": float(fixed_priors.get("prec", 1)),
    }
    if "min_fitted_rows" in model_config:
        settings["min_fitted_rows"] = int(model_config["min_fitted_rows"])
    if "offset" in model_config:
        offset_match = re.fullmatch(
            r"log\((\w+)(?:/([\d.e]+))?\)", model_config["offset"].replace(" ", "")
        )
        if not offset_match:
            raise ValueError(
                f"The offset must read log(column) or log(column/number), not {model_config['offset']!r}"
            )
        settings |= {
            "exposure": offset_match[1],
            "exposure_unit": float(offset_match[2] or 1),
        }
    if "hyperparameters" in model_config:
        prior = model_config["hyperparameters"][0]["prec"]
        if prior["prior"] != _PRIOR:
            raise ValueError(f"Only the prior {_PRIOR} is supported")
        # Parameters may be plain or labelled numbers, as in [0.5, x: 0.01].
        limit, probability = [
            next(iter(item.values())) if isinstance(item, dict) else item
            for item in prior["param"]
        ]
        settings |= {
            "sd_limit": float(limit),
            "sd_limit_probability": float(probability),
        }
    return settings


def _parse_experiment(settings: Mapping[str, Any]) -> Experiment:
    return Experiment(
        name=str(settings["name"]),
        description=settings.get("description", ""),
        dataset=settings["dataset"],
        target=settings["target"],
        series_keys=tuple(settings.get("series_keys", ())),
        train=_parse_period(settings["train"]),
        test=_parse_period(settings["test"]),
        features=tuple(
            _parse_term(entry, int(entry["bins"]))
            for entry in settings.get("features", ())
        ),
        random_effects=tuple(
            _parse_term(entry) for entry in settings.get("random_effects", ())
        ),
        **_parse_model_settings(settings.get("model", {})),
    )
