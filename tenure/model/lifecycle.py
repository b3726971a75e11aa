"""The subscription state machine and the possible outcomes of processing an event."""

ACTIVE = "active"
EXPIRED = "expired"
CANCELLED = "cancelled"
PENDING_RENEWAL = "pending_renewal"
SUSPENDED = "suspended"
STATUSES = (ACTIVE, EXPIRED, CANCELLED, PENDING_RENEWAL, SUSPENDED)

NEW_SUBSCRIPTION = "new_subscription"
RENEWAL = "renewal"
CANCELLATION = "cancellation"
REFUND = "refund"
EXPIRY = "expiry"
EXTENSION = "extension"

# Listed in lifecycle order, which breaks ties between events with the same timestamp.
EVENT_TYPES = (NEW_SUBSCRIPTION, RENEWAL, CANCELLATION, REFUND, EXPIRY, EXTENSION)
CHARGE_TYPES = (NEW_SUBSCRIPTION, RENEWAL)

# Valid status transitions per event type. None means the subscription does not exist yet.
TRANSITIONS: dict[str, dict[str | None, str]] = {
    NEW_SUBSCRIPTION: {None: ACTIVE},
    RENEWAL: dict.fromkeys((ACTIVE, PENDING_RENEWAL, EXPIRED), ACTIVE),
    CANCELLATION: dict.fromkeys((ACTIVE, PENDING_RENEWAL, SUSPENDED), CANCELLED),
    REFUND: {status: status for status in (ACTIVE, EXPIRED, CANCELLED)},
    EXPIRY: dict.fromkeys((ACTIVE, PENDING_RENEWAL), EXPIRED),
    EXTENSION: dict.fromkeys(STATUSES, ACTIVE),
}

APPLIED = "applied"
DUPLICATE = "duplicate"
KEY_CONFLICT = "key_conflict"
LATE = "late"
ILLEGAL = "illegal"
INVALID = "invalid"

MAX_RENEWAL_ATTEMPTS = 3
