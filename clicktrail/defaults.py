"""Default topic names, durations and limits that the shop's producers and consumers rely on."""

from datetime import timedelta

# The two input topics and the output topic.
CLICK_TOPIC = "stream-clicks"
PURCHASE_TOPIC = "stream-purchases"
ATTRIBUTION_TOPIC = "attributed-purchases"

# Watermark delay: how far an event may lag the maximum event time before a stateful stream drops it.
LATENESS = timedelta(seconds=20)

# Attribution window: a purchase is attributed to clicks that precede it by less than this duration.
HORIZON = timedelta(minutes=1)

# Duration and slide interval of the sliding purchase windows.
WINDOW_SIZE = timedelta(seconds=10)
WINDOW_SLIDE = timedelta(seconds=5)

# Inactivity longer than this ends a user's session.
SESSION_GAP = timedelta(minutes=30)

# After an accepted click, the same user's clicks are suppressed for this long.
COOLDOWN = timedelta(seconds=10)

# The range of values expected from a healthy producer.
MIN_VALID_VALUE = 1
MAX_VALID_VALUE = 1000
