"""Configuration for screening, curve fitting and baseline training."""

from dataclasses import dataclass

from noonarc.layout import CHANNELS


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. All ranges are inclusive.

    Attributes:
        fit_window: Time window for diffuse and ratio samples, as fractions of the day.
        max_sample_var: Maximum short-term variability of a steady diffuse or ratio sample.
        sky_window: Time window for sky samples, as fractions of the day.
        max_sky_var: Variability at or above which the sky is classified as cloudy.
        min_ratio_samples: Minimum number of steady ratio samples per channel and day.
        min_sky_samples: Minimum number of clear sky samples per day.
        omega_range: Allowed angular frequency range of a daily cosine, in radians per day.
        train_days: Range of training days, during which the instruments are assumed to be healthy.
        label_channel: Channel whose amplitude the baseline predicts.
        alarm_threshold: Robust z-score beyond which a day is flagged (Iglewicz and Hoaglin, 1993).
        gain_tolerance: Maximum relative gain error before a channel is considered faulty.
        max_iter: Maximum number of regression iterations in the ``pyspark.ml`` pipeline.
    """

    fit_window: tuple[float, float] = (0.3, 0.7)
    max_sample_var: float = 0.05
    sky_window: tuple[float, float] = (0.3, 0.7)
    max_sky_var: float = 1.0
    min_ratio_samples: int = 1000
    min_sky_samples: int = 1000
    omega_range: tuple[float, float] = (1.0, 12.0)
    train_days: tuple[int, int] = (30, 60)
    label_channel: int = 1
    alarm_threshold: float = 3.5
    gain_tolerance: float = 0.1
    max_iter: int = 10

    def __post_init__(self) -> None:
        for name in ("fit_window", "sky_window", "omega_range", "train_days"):
            bounds = getattr(self, name)
            if len(bounds) != 2 or not bounds[0] <= bounds[1]:
                raise ValueError(f"{name} must be an ascending pair, not {bounds}")
            if name.endswith("_window") and not 0 <= bounds[0] < bounds[1] <= 1:
                raise ValueError(
                    f"{name} must be a stretch between 0 and 1, not {bounds}"
                )
        if not 0 < self.omega_range[0] < self.omega_range[1]:
            raise ValueError(
                f"omega_range must be a stretch above 0, not {self.omega_range}"
            )
        if min(self.min_ratio_samples, self.min_sky_samples, self.max_iter) < 1:
            raise ValueError(
                "min_ratio_samples, min_sky_samples and max_iter must be at least 1"
            )
        if self.label_channel not in CHANNELS:
            raise ValueError(
                f"label_channel must be one of {CHANNELS}, not {self.label_channel}"
            )


DEFAULTS = Settings()
