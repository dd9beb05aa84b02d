-- uses: candidates
SELECT * FROM candidates WHERE place <= 5
