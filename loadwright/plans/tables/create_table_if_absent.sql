-- Creating the events table again keeps all its rows.
SELECT * FROM ticket_events
