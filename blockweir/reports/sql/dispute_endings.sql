SELECT *
FROM dispute_events
WHERE event_name IN ('DisputeAccepted', 'DisputeRejected', 'DisputeDrawn', 'DisputeCancelled')
