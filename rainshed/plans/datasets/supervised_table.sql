-- uses: labelled_rows
SELECT *,
    (month(ts) = 1)::INT AS m_1, (month(ts) = 2)::INT AS m_2, (month(ts) = 3)::INT AS m_3,
    (month(ts) = 4)::INT AS m_4, (month(ts) = 5)::INT AS m_5, (month(ts) = 6)::INT AS m_6,
    (month(ts) = 7)::INT AS m_7, (month(ts) = 8)::INT AS m_8, (month(ts) = 9)::INT AS m_9,
    (month(ts) = 10)::INT AS m_10, (month(ts) = 11)::INT AS m_11, (month(ts) = 12)::INT AS m_12,
    (hour(ts) = 0)::INT AS h_0, (hour(ts) = 1)::INT AS h_1, (hour(ts) = 2)::INT AS h_2,
    (hour(ts) = 3)::INT AS h_3, (hour(ts) = 4)::INT AS h_4, (hour(ts) = 5)::INT AS h_5,
    (hour(ts) = 6)::INT AS h_6, (hour(ts) = 7)::INT AS h_7, (hour(ts) = 8)::INT AS h_8,
    (hour(ts) = 9)::INT AS h_9, (hour(ts) = 10)::INT AS h_10, (hour(ts) = 11)::INT AS h_11,
    (hour(ts) = 12)::INT AS h_12, (hour(ts) = 13)::INT AS h_13, (hour(ts) = 14)::INT AS h_14,
    (hour(ts) = 15)::INT AS h_15, (hour(ts) = 16)::INT AS h_16, (hour(ts) = 17)::INT AS h_17,
    (hour(ts) = 18)::INT AS h_18, (hour(ts) = 19)::INT AS h_19, (hour(ts) = 20)::INT AS h_20,
    (hour(ts) = 21)::INT AS h_21, (hour(ts) = 22)::INT AS h_22, (hour(ts) = 23)::INT AS h_23
FROM labelled_rows
