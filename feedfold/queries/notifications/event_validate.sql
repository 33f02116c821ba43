-- The verdict on every notification.
SELECT seq, verdict FROM {{notifications/parsed_notifications}}
