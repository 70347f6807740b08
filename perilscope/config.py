"""Configuration for event cleaning and for the vulnerability and budget models."""

from dataclasses import dataclass, replace
from typing import Any, Self

# Results are keyed by (state, hazard), referred to as a "pair" throughout the project.
PAIR_KEYS = ("state", "disaster_type")

# Event impact measures. Both the raw and the cleaned damage column are in thousands of US dollars.
RAW_DAMAGE_COL = "total_damage_000_us"
DAMAGE_COL = "total_damage_usd"
DEATHS_COL = "total_deaths"
AFFECTED_COL = "total_affected"
MEASURE_COLS = (DAMAGE_COL, DEATHS_COL, AFFECTED_COL)
RAW_MEASURE_COLS = (RAW_DAMAGE_COL, DEATHS_COL, AFFECTED_COL)

VULNERABILITY_INDEX_COL = "historical_vulnerability_index"


@dataclass(frozen=True)
class CleaningProfile:
    """Filter criteria applied to the event log.

    Attributes:
        country: The country to keep, or None for every country in the states table.
        group: The disaster group to keep.
        hazards: The hazards to keep, using the event log's standard spelling.
        lenient_labels: Strip and lowercase hazard labels, both for matching and in the output.
        single_state: Drop events that match multiple states instead of assigning them to the first.
    """

    country: str | None = "India"
    group: str = "Natural"
    hazards: tuple[str, ...] = ("Flood", "Storm", "Extreme temperature", "Earthquake")
    lenient_labels: bool = False
    single_state: bool = False

    @property
    def labels(self) -> tuple[str, ...]:
        """The hazard labels as they appear in the cleaned events."""
        return (
            tuple(map(str.lower, self.hazards)) if self.lenient_labels else self.hazards
        )


HISTORICAL_PROFILE = CleaningProfile()
BUDGET_PROFILE = CleaningProfile(lenient_labels=True, single_state=True)


@dataclass(frozen=True)
class VulnerabilityWeights:
    """Component weights of the vulnerability index.

    Attributes:
        financial: Weight of damage in a pair's severity; the remainder goes to human impact.
        deaths: Weight of deaths in the human impact; the remainder goes to people affected.
    """

    financial: float = 0.6
    deaths: float = 0.5


@dataclass(frozen=True)
class BudgetModel:
    """Parameters for computing a reserve from a pair's history and weather severity (0 to 1).

    Attributes:
        weather_amplifier: Relative increase in occurrence probability at maximum severity.
        probability_cap: Upper bound on the occurrence probability.
        low_loss, medium_loss, high_loss: Loss in each scenario, as a multiple of typical damage.
        low_weight, high_weight: Scenario weights at zero severity; the remainder goes to medium.
        low_weight_fall, high_weight_rise: Change in those weights at maximum severity.
        z_score: Standard deviations reserved above the mean loss; 1.28 is the 90th percentile.
        tier_limits: Maximum priority scores for the Low, Medium and High tiers.
    """

    weather_amplifier: float = 0.40
    probability_cap: float = 0.98
    low_loss: float = 0.5
    medium_loss: float = 1.0
    high_loss: float = 2.5
    low_weight: float = 0.40
    high_weight: float = 0.10
    low_weight_fall: float = 0.20
    high_weight_rise: float = 0.50
    z_score: float = 1.28
    tier_limits: tuple[float, float, float] = (15.0, 40.0, 70.0)


@dataclass(frozen=True)
class FallbackWeather:
    """Default weather for a state without a usable forecast, in degrees Celsius, mm/day and m/s."""

    avg_temp: float = 28.0
    total_rain_24h: float = 0.0
    avg_wind: float = 5.0


DEFAULT_WEIGHTS = VulnerabilityWeights()
DEFAULT_MODEL = BudgetModel()
DEFAULT_FALLBACK = FallbackWeather()


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration. Both cleaning profiles share the country and hazards."""

    country: str | None = HISTORICAL_PROFILE.country
    hazards: tuple[str, ...] = HISTORICAL_PROFILE.hazards
    weights: VulnerabilityWeights = DEFAULT_WEIGHTS
    model: BudgetModel = DEFAULT_MODEL
    fallback: FallbackWeather = DEFAULT_FALLBACK

    @classmethod
    def from_dict(cls, overrides: dict[str, Any]) -> Self:
        """Build settings from a nested dict of overrides, such as a parsed TOML file."""
        sections = {
            "weights": VulnerabilityWeights,
            "model": BudgetModel,
            "fallback": FallbackWeather,
        }
        return cls(
            **{
                name: sections[name](**value) if name in sections else value
                for name, value in overrides.items()
            }
        )

    @property
    def historical_profile(self) -> CleaningProfile:
        """The cleaning profile for the historical job."""
        return replace(
            HISTORICAL_PROFILE, country=self.country, hazards=tuple(self.hazards)
        )

    @property
    def budget_profile(self) -> CleaningProfile:
        """The cleaning profile for the budget job."""
        return replace(
            BUDGET_PROFILE, country=self.country, hazards=tuple(self.hazards)
        )


DEFAULT_SETTINGS = Settings()
