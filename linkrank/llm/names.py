"""Names that people are recognised by in running text; given names by gender.

Names that are mostly other words at the start of a sentence (Will, May,
April, June) are left out; such people are found by a form of address.
"""

KNOWN = {
    "f": """
        Abigail Ada Adele Adriana Agatha Agnes Aisha Alexandra Alexis Alice Alicia Alina Alison Allison Alma Amanda Amber Amelia Amina Amy Ana Anastasia Andrea
        Angela Angelica Angelina Anita Ann Anna Annabelle Anne Annette Annie Antonia Ariana Ashley Astrid Audrey Aurora Ava Barbara Beatrice Beatriz Bella Bernadette
        Bernice Bertha Beth Bethany Betty Beverly Bianca Birgit Bonnie Brenda Bridget Brigitte Brittany Brooke Camila Camille Candice Carla Carmen Carol Carole Carolina
        Caroline Carolyn Catalina Catherine Cathy Cecilia Celia Chantal Charlene Charlotte Chelsea Cheryl Chiara Chloe Christina Christine Cindy Claire Clara Claudia
        Colleen Connie Constance Cora Courtney Crystal Cynthia Daisy Danielle Daphne Dawn Deborah Debra Delia Denise Diana Diane Dolores Donna Dora Doris Dorothy
        Edith Edna Eileen Elaine Eleanor Elena Elisabeth Elise Eliza Elizabeth Ella Ellen Eloise Elsa Elsie Emilia Emily Emma Erica Erika Erin Esmeralda Estelle
        Esther Ethel Eugenia Eva Eve Evelyn Farah Fatima Felicia Fiona Flora Florence Frances Francesca Franziska Freya Frieda Gabriela Gabrielle Gail Genevieve
        Georgia Geraldine Gertrude Gillian Gina Giulia Gladys Gloria Grace Greta Guadalupe Gwendolyn Hannah Harriet Hazel Heather Heidi Helen Helena Helga Henrietta
        Hilary Hilda Holly Ida Ilse Ines Ingrid Irene Irina Iris Irma Isabel Isabella Isabelle Ivy Jackie Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanette
        Jeanne Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyn Josephine Joyce Juanita Judith Judy Julia Juliana Julie Juliet Justine Karen Karin
        Karina Katarina Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katrina Kayla Kelly Kimberly Kirsten Kristen Kristin Kristina Lara Larissa Laura Lauren
        Leah Lena Leonora Leslie Leticia Lillian Lily Linda Lisa Liz Lois Lola Lorena Loretta Lori Lorraine Louisa Louise Lucia Lucille Lucinda Lucy Luisa Lydia
        Lynn Mabel Madeleine Madison Magdalena Maggie Manuela Marcia Margaret Margarita Margot Maria María Mariam Marianne Marie Marilyn Marina Marion Marjorie
        Marlene Marta Martha Martina Mary Mathilde Matilda Maureen Maya Megan Melanie Melissa Mercedes Meredith Mia Michelle Mildred Miranda Miriam Molly Monica
        Monika Monique Muriel Nadia Nancy Naomi Natalia Natalie Natasha Nicole Nina Nora Norma Olga Olivia Ophelia Paige Pamela Patricia Patty Paula Pauline Peggy
        Penelope Petra Phoebe Phyllis Pilar Priscilla Priya Rachel Ramona Rebecca Regina Renate Renee Rhonda Rita Roberta Rosa Rosalie Rose Rosemary Roxanne Ruby
        Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Selena Sharon Sheila Shirley Silvia Simone Sofia Sonia Sophia Sophie Stacy Stella Stephanie Sue Susan
        Susanne Suzanne Sylvia Tamara Tanya Tara Tatiana Teresa Theresa Tiffany Tina Tracy Ursula Valentina Valerie Vanessa Vera Veronica Victoria Viola Virginia
        Vivian Wanda Wendy Wilhelmina Wilma Yolanda Yvette Yvonne Zoe
        Александра Алина Алла Анастасия Анна Антонина Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета Жанна Зоя Инна Ирина Ксения
        Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Римма Светлана София Тамара Татьяна Ульяна Юлия Яна
    """,
    "m": """
        Aaron Abdul Abel Abraham Adam Adrian Ahmed Alan Albert Alberto Alejandro Alexander Alexandre Alfonso Alfred Ali Allan Allen Alvin Amir Anders André Andreas
        Andres Andrew Andy Angelo Anthony Antoine Anton Antonio Archibald Armando Arnold Arthur Arturo Axel Barack Barry Bartholomew Ben Benedict Benjamin Bernard Bernd
        Bernhard Bert Bill Billy Björn Bob Bobby Boris Brad Bradley Brandon Brendan Brent Brian Bruce Bruno Bryan Byron Calvin Cameron Carl Carlo Carlos Cecil Cedric
        Cesar Chad Charles Chester Chris Christian Christoph Christopher Clarence Claude Clayton Clifford Clinton Clive Clyde Colin Conrad Constantin Corey Craig Curtis
        Dale Damian Dan Daniel Danny Darren Darryl Dave David Dean Dennis Derek Desmond Dieter Diego Dietrich Dimitri Dirk Dmitri Dominic Don Donald Doug Douglas Duncan
        Dustin Dwayne Dwight Dylan Earl Ed Eddie Edgar Edmund Eduardo Edward Edwin Eli Elias Elijah Elliot Elmer Emanuel Emil Emilio Emmanuel Enrico Enrique Eric Erich
        Erik Ernest Ernesto Ernst Erwin Ethan Eugene Evan Fabian Felipe Felix Ferdinand Fernando Floyd Francesco Francis Francisco François Frank Franklin Franz Fred
        Frederic Frederick Friedrich Fritz Gabriel Gareth Gary Gavin Geoffrey Georg George Georges Gerald Gerard Gerhard Gilbert Giorgio Giovanni Giuseppe Glenn Gordon
        Graham Greg Gregory Guillermo Günter Gustav Guy Hans Harald Harold Harry Harvey Hassan Hector Heinrich Heinz Helmut Henri Henrik Henry Herbert Herman Hermann
        Horace Horst Howard Hubert Hugh Hugo Humphrey Ian Ibrahim Igor Immanuel Isaac Ismail Ivan Jack Jackson Jacob Jacques Jaime Jake Jakob James Jan Jared Jason Javier Jay Jeff
        Jeffrey Jens Jeremy Jerome Jerry Jesse Jesus Jim Jimmy Joachim Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jorge José Jose Joseph Joshua Juan
        Jules Julian Julien Julio Julius Jürgen Justin Karl Keith Kenneth Kevin Klaus Konrad Kurt Kyle Lance Larry Lars Laurence Laurent Lawrence Lee Leo Leon Leonard
        Leonardo Leopold Leroy Lester Lewis Liam Lloyd Logan Lorenzo Louis Luca Lucas Luciano Ludwig Luigi Luis Lukas Luke Luther Malcolm Manfred Manuel Marc Marcel
        Marco Marcus Mario Mark Markus Marshall Martin Marvin Mateo Mathias Matteo Matthew Matthias Maurice Max Maximilian Maxwell Melvin Michael Michel Miguel Mike
        Mikhail Milton Mitchell Mohamed Mohammad Mohammed Morris Moritz Muhammad Nathan Nathaniel Neil Nelson Nicholas Nick Nicolas Niels Nigel Nikolai Noah Noel Norbert
        Norman Olaf Oleg Oliver Omar Orlando Oscar Oskar Otto Owen Pablo Patrick Paul Paulo Pedro Percy Perry Peter Phil Philip Philipp Philippe Phillip Pierre Pietro
        Rafael Rainer Ralph Ramon Randall Randy Raphael Raul Ray Raymond Reginald Reinhard René Ricardo Richard Rick Rob Robert Roberto Rodney Rodrigo Roger Roland Rolf
        Roman Ron Ronald Rory Ross Roy Rudolf Rudolph Rupert Russell Ryan Salvador Samuel Santiago Scott Sean Sebastian Sergei Sergio Seth Shane Shaun Shawn Sidney
        Siegfried Sigmund Simon Spencer Stanley Stefan Stephen Steve Steven Stewart Stuart Sven Ted Terence Terrence Terry Theo Theodor Theodore Thomas Tim Timothy
        Tobias Todd Tom Tommy Tony Travis Trevor Tristan Tyler Ulrich Umberto Uwe Valentin Vernon Victor Vincent Vincenzo Vladimir Wallace Walter Warren Wayne Werner
        Wesley Wilfred Wilhelm William Willie Winston Wolfgang Xavier Yusuf Yves Zachary
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий
        Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Петр Роман Руслан
        Семён Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав
    """,
    "n": "Alex Andi Ariel Avery Casey Charlie Dana Jamie Jessie Jordan Kai Kim Kit Mika Morgan Noa Pat Quinn Riley Robin Rowan Sam Sasha Sidney Taylor Toni Саша Женя Валя",
}

#: Frequent family names that are hardly ever another word; they stand before or after given names.
FAMILIES = """
    Agarwal Ahmed Banerjee Chatterjee Chaudhary Chowdhury Das Desai Gupta Iyer Jain Joshi Khan Kumar Mehta Mishra Mukherjee Nair Patel Rao Reddy Shah Sharma Singh Verma
    Bui Dang Duong Hoang Huynh Ngo Nguyen Pham Phan Tran Truong Nguyễn Phạm Trần Chen Huang Liu Wang Xu Yang Zhang Zhao Zhou Choi Jeong
    Fujita Ito Kobayashi Nakamura Sato Suzuki Takahashi Tanaka Watanabe Yamamoto
    Abdullah Adeyemi Hussain Hussein Okafor Mensah Yilmaz Yılmaz Demir Kaya
    Fernandez Fernández Garcia García Gonzalez González Hernandez Hernández Lopez López Martinez Martínez Perez Pérez Rodriguez Rodríguez Sanchez Sánchez
"""
#: Capitalised words that are no given name where a family name follows.
NOT_GIVEN = """
    A An And As At Both But By Der Die Das For From If In It Its Later Many Meet Near New No Now Of Old On Or Our Since So That The Their Then These They This Those To Was We When While With El La Le Les
"""
#: Capitalised words that make a place or thing of the given name before them.
NOT_FAMILIES = """
    Airport Avenue Bay Beach Bridge Castle Church City College County Court Creek Day District Falls Foundation Garden Gardens Hall Harbor Hospital Hotel House Island Islands Lake Library Museum
    Park Period Prize River Road School Square State Station Stadium Street Theatre Theater Tower Town University Valley Village
"""
