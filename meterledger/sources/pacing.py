"""Keeping the calls of many tasks to one rate, and pausing when the service asks for it.

Tasks cannot talk to each other, so they share the clock instead. Time is cut into turns of one call
each, and task ``n`` of ``tasks`` owns every turn whose number leaves the remainder ``n``. The rate then
holds from the first call on, across waves and restarted tasks, as well as the machines' clocks agree.

The service may bear less than that rate. A task that is told so halves the share of its turns that it
uses, and wins it back a little with each call that is accepted (Chiu and Jain, 1989). Tasks that act
alike in this way settle on even shares of what the service allows.
"""

import math
import threading
import time
from datetime import UTC
from email.utils import parsedate_to_datetime

# The least share of its turns that a task uses, and what each accepted call adds to the share.
LEAST_SHARE, SHARE_REGAINED = 1 / 64, 1 / 256


class Clock:
    """Seconds since 1970."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


class NotSent(Exception):
    """The service has asked for a longer pause than a task may wait."""


class RateLimiter:
    """Lets the threads of one task start their calls in the task's turns. No rate means no turns."""

    def __init__(
        self,
        clock: Clock,
        calls_per_second: float | None,
        task: int,
        tasks: int,
        longest_pause: float,
    ):
        self._clock = clock
        self._rate = calls_per_second
        self._longest_pause = longest_pause
        self._task, self._tasks = task % tasks, tasks
        self._last_cycle = self._paused_until = -math.inf
        self._share, self._slowed_at = 1.0, -math.inf
        self._queue = threading.Lock()
        self._pausing = threading.Lock()

    def wait_for_turn(self) -> None:
        """Return when a call may start. A pause that begins meanwhile moves the turn behind it."""
        with self._queue:
            while True:
                now = self._clock.now()
                if self._paused_until - now > self._longest_pause:
                    raise NotSent(
                        f"the service asked for a pause of {self._paused_until - now:.0f} more seconds"
                    )
                start = self._take_turn(max(now, self._paused_until))
                self._clock.sleep(start - now)
                if start >= self._paused_until:
                    return

    def pause(self, seconds: float) -> None:
        """Start no call for that long, in any thread."""
        with self._pausing:
            self._paused_until = max(self._paused_until, self._clock.now() + seconds)

    @property
    def paused_until(self) -> float:
        return self._paused_until

    def slow_down(self, started: float) -> None:
        """For a call that was one too many. Calls that were under way together count as one."""
        with self._pausing:
            if started > self._slowed_at:
                self._share, self._slowed_at = (
                    max(self._share / 2, LEAST_SHARE),
                    self._clock.now(),
                )

    def speed_up(self) -> None:
        """For a call that was accepted."""
        with self._pausing:
            self._share = min(self._share + SHARE_REGAINED, 1.0)

    def sit_out_pause(self) -> None:
        """For the end of a task, since the task that follows would know nothing of the pause."""
        if 0 < (rest := self._paused_until - self._clock.now()) <= self._longest_pause:
            self._clock.sleep(rest)

    def _take_turn(self, earliest: float) -> float:
        if self._rate is None:
            return earliest
        cycle = math.ceil((earliest * self._rate - self._task) / self._tasks)
        self._last_cycle = max(cycle, self._last_cycle + math.ceil(1 / self._share))
        return max((self._last_cycle * self._tasks + self._task) / self._rate, earliest)


def parse_retry_after(retry_after: str | None, now: float) -> float:
    """The seconds that a ``Retry-After`` header asks for, as a number or a date. Anything else asks for none."""
    text = (retry_after or "").strip()
    if text.isascii() and text.isdigit():
        return float(text)
    try:
        until = parsedate_to_datetime(text)
    except ValueError:
        return 0.0
    return max(until.replace(tzinfo=until.tzinfo or UTC).timestamp() - now, 0.0)
