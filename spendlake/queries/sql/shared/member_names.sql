SELECT dimension, id, min(nome) AS nome FROM members GROUP BY ALL
