SELECT (3 - grouping(report_month) - grouping(bmmc) - grouping(sectionname))::INT AS level,
       report_month, bmmc, sectionname,
       count(*) AS payments,
       count(DISTINCT notificationno) AS claims,
       sum(tr_amount) AS paid,
       sum(after_discuss::DECIMAL(38, 2) - before_discuss) AS negotiated_change
FROM (SELECT *, date_trunc('month', report_date)::DATE AS report_month FROM ex_gratia_claims)
GROUP BY ROLLUP (report_month, bmmc, sectionname)
