-- Whether the given time lies in the default change window.
$1 >= TIMESTAMP '2025-08-01 00:00:00' AND $1 < TIMESTAMP '2025-08-31 23:59:59'
