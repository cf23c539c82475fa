WITH spans AS (
    SELECT notificationtime::DATE AS opens,
           greatest(opens, ifnull(commercial_close_date::DATE, DATE 'infinity')) AS closes,
           all_damage_loss
    FROM total_loss_claims
    WHERE notificationtime IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS as_of FROM spans
)
SELECT as_of,
       count(*) FILTER (opens = as_of) AS opened,
       count(*) FILTER (closes = as_of) AS closed,
       count(*) FILTER (closes > as_of) AS open_vehicles,
       ifnull(sum(all_damage_loss) FILTER (closes > as_of), 0) AS open_amount
FROM calendar
LEFT JOIN spans ON as_of BETWEEN opens AND closes
GROUP BY as_of
