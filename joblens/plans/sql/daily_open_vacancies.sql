-- uses: vacancy_spells
WITH calendar AS (
    SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS day FROM vacancy_spells
)
SELECT day, count(*) FILTER (first_day = day) AS opened, count(*) FILTER (last_day = day) AS closed,
    count(vacancy_id) AS open_vacancies
FROM calendar LEFT JOIN vacancy_spells ON day BETWEEN first_day AND last_day
GROUP BY day
