"""Immutable rule set of a recognition workspace.

Every job takes a ``RecognitionConfig``; the defaults are the rules the chat app ships with.
Values are compiled into column literals, so changing them never changes the plan shape.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


def utc(*args: int) -> datetime:
    """A UTC datetime, e.g. ``utc(2024, 3, 1, 9)``."""
    return datetime(*args, tzinfo=timezone.utc)


# Emoji names that count as recognition, matched exactly and case-sensitively.
TRACKED_REACTIONS = ("helpful", "thank-you", "brilliant", "clutch")

# Reaction counts of one message that trigger a congratulation DM to its author.
THRESHOLDS = (1, 5, 10, 20)

# All-time counts of one user that trigger a public shoutout.
MILESTONES = (10, 25, 50, 100, 250, 500)

# Title bands: lowest all-time count for each title, highest band first.
TITLES = (
    (500, "Hall of Fame"),
    (250, "Legend"),
    (100, "Champion"),
    (50, "Expert"),
    (25, "Mentor"),
    (10, "Helper"),
    (1, "Contributor"),
)
DEFAULT_TITLE = "Newcomer"

# Leaderboard medals by 0-based position: gold, silver, bronze, keycap 4, keycap 5;
# every later position gets the sports medal.
MEDALS = ("\U0001F947", "\U0001F948", "\U0001F949", "4️⃣", "5️⃣")
OTHER_MEDAL = "\U0001F3C5"

# Congratulation text per threshold; other configured levels use THRESHOLD_FALLBACK.
THRESHOLD_TEXTS = (
    (1, "Someone found your message helpful! You're making a difference. \U0001F31F"),
    (5, "Wow! 5 people found your message helpful! You're on fire! \U0001F525"),
    (10, "Amazing! 10 helpful reactions! You're a real team asset! \U0001F4AA"),
    (20, "Incredible! 20 helpful reactions! You're a superstar! ⭐"),
)
THRESHOLD_FALLBACK = "Your message just hit {level} helpful reactions!"

# Channel that receives monthly leaderboards; shoutouts go there unless set apart.
DEFAULT_CHANNEL = "dynamic-agency-hq"


@dataclass(frozen=True)
class RecognitionConfig:
    """Rules and parameters shared by every job.

    ``slice_seconds`` is the width of the time slices that split one key's events for the
    ordered counters, so that a hot message or user spreads over many tasks instead of one.
    ``state_as_of`` is the moment stored state tables describe; logs continue from it.
    """

    tracked_reactions: tuple[str, ...] = TRACKED_REACTIONS
    thresholds: tuple[int, ...] = THRESHOLDS
    milestones: tuple[int, ...] = MILESTONES
    titles: tuple[tuple[int, str], ...] = TITLES
    default_title: str = DEFAULT_TITLE
    medals: tuple[str, ...] = MEDALS
    other_medal: str = OTHER_MEDAL
    threshold_texts: tuple[tuple[int, str], ...] = THRESHOLD_TEXTS
    threshold_fallback: str = THRESHOLD_FALLBACK
    leaderboard_size: int = 5
    recent_kudos_size: int = 5
    leaderboard_channel: str = DEFAULT_CHANNEL
    shoutout_channel: str | None = None
    zone: str = "UTC"
    slice_seconds: int = 3600
    state_as_of: datetime = field(default_factory=lambda: utc(2023, 11, 1))
    default_as_of: datetime = field(default_factory=lambda: utc(2024, 3, 1, 9))

    @property
    def shoutout_target(self) -> str:
        return self.shoutout_channel or self.leaderboard_channel


DEFAULT = RecognitionConfig()
