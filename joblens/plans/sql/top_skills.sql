-- uses: skill_frequencies
SELECT skill, row_number() OVER (ORDER BY mentions DESC, skill)::INT AS place, mentions
FROM skill_frequencies
QUALIFY place <= 15
