-- Each sale as a line of pipe-delimited text.
SELECT concat(
    salesid, '|', listid, '|', sellerid, '|', buyerid, '|', eventid, '|', dateid, '|', qtysold, '|',
    pricepaid, '|', commission, '|', strftime(saletime, '%Y-%m-%d %H:%M:%S.%f')
) AS line
FROM ticket_sales
