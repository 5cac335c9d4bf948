-- Sales and tickets per event.
SELECT eventid, count(*) AS sale_count, sum(qtysold)::BIGINT AS tickets FROM ticket_sales GROUP BY ALL
