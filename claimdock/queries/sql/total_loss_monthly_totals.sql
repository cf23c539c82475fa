SELECT date_trunc('month', notificationtime)::DATE AS notified_month,
       damage_type,
       count(*) AS vehicles,
       count(DISTINCT notificationno) AS claims,
       sum(ifnull(all_damage_loss, 0)) AS gross_loss,
       sum(ifnull(auction_deduction, 0)) AS salvage,
       gross_loss - salvage AS net_loss,
       count(commercial_close_date - notificationtime) AS closed,
       median(commercial_close_date::DATE - notificationtime::DATE) AS median_days_to_close
FROM total_loss_claims
GROUP BY 1, 2
