WITH received AS (
    SELECT bmmc, insured, count(*) AS payments, sum(tr_amount) AS paid
    FROM ex_gratia_claims
    WHERE insured IS NOT NULL AND tr_amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT bmmc,
       (row_number() OVER (PARTITION BY bmmc ORDER BY paid DESC, insured))::INT AS place,
       insured, payments, paid,
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY bmmc), 0)::DOUBLE AS office_share
FROM received
QUALIFY place <= 10
